"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.session import create_local_dataframe

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    *(
        "row_key",
        "text_hash",
        "document",
        "document_key",
        "stays",
        "salt",
        "bytes",
        "content",
        "fingerprint",
        "node",
    ),
    *(
        "root",
        "anchor",
        "start",
        "found_spans",
        "found_secrets",
        "id_block",
        "candidate_bitmaps",
        "position",
        "lead",
    ),
    *("sorted_range", "rows_before", "label", "quality_score", "original_text", "a.b"),
)
_SYLLABLES = (
    "an",
    "be",
    "cor",
    "di",
    "el",
    "fu",
    "gé",
    "ho",
    "in",
    "jo",
    "ka",
    "lu",
    "mö",
    "no",
    "pa",
    "ri",
    "the",
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." if rng.random() < 0.1 else word for word in words)


def make_edge_case_documents() -> list[Document]:
    """Return edge cases: null and duplicate ids, duplicate rows, and duplicate, null, empty, blank, periodic and long text."""
    shared_text = generate_text(0, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, shared_text),
        (4, shared_text),
        (5, shared_text.upper()),
        (6, generate_text(1, 30) + " " + shared_text + " " + generate_text(2, 30)),
        (6, generate_text(3, 40)),
        (None, shared_text),
        (None, generate_text(4, 40)),
        (None, None),
        (-7, "word"),
        (2**62, "Two Words"),
        (8, "two words"),
        (9, "ab" * 700),
        (10, "日本語のテキスト 🙂 ΟΔΟΣ İstanbul e\N{COMBINING ACUTE ACCENT}\0 " * 9),
        (11, generate_text(5, 30_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame in up to three partitions, adding a null column and all `CLASHING_COLUMNS`."""
    df = create_local_dataframe(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        "doc_id bigint, text string",
    )
    extra_cols = [F.lit("extra").alias(name) for name in CLASHING_COLUMNS]
    return df.coalesce(3).select(
        "*", F.lit(None).cast("string").alias("lang"), *extra_cols
    )


def load_sample_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    assert set(CLASHING_COLUMNS) <= set(result_df.columns)
    assert len(set(result_df.columns)) == len(result_df.columns)
