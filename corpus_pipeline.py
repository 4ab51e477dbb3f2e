"""Five-stage pipeline that turns raw documents into packed training sequences, with Parquet checkpoints between stages.

Each stage takes a SparkSession, the previous stage's output and the input directory. Null text is treated as empty,
rows with a null id are processed normally, duplicate rows are reduced to one, and empty input produces empty output.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm.exact_dedup import drop_exact_duplicates
from tidebook.llm.frames import unique_column_name, materialize
from tidebook.llm.quality import drop_low_quality
from tidebook.llm.queries import (
    THRESHOLD,
    pack_with_checksums,
    train_quality_model,
    read_table,
)
from tidebook.llm.secret_scan import redact_secrets
from tidebook.llm.simhash import drop_near_duplicates
from tidebook.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in `sf_dir` and filter out low-quality documents."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir), THRESHOLD)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash matches (Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and recompute `n_chars` for modified rows."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    original_text_col = unique_column_name(docs, "original_text")
    redacted_df = redact_secrets(docs.withColumn(original_text_col, F.col("text")))
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.col("text") != F.col(original_text_col), text_length).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack similar documents into 2048-token sequences. Return one row per document piece, with its token ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir)
    for stage_name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), stage_name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a text corpus."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
