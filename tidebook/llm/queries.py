"""Predefined corpus reports. Each applies one operator to a full table in a folder and summarizes the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm.byte_bpe import (
    ByteTokenizer,
    decode_documents,
    encode_documents,
    ids_to_bytes,
)
from tidebook.llm.documents import text_bytes
from tidebook.llm.exact_dedup import find_exact_duplicates
from tidebook.llm.learning import in_fold
from tidebook.llm.merges import get_tokenizer_path
from tidebook.llm.packing import pack_documents
from tidebook.llm.quality import QualityModel, fit_quality, score_quality
from tidebook.llm.repeats import remove_repeated_substrings
from tidebook.llm.search import quantize, top_k
from tidebook.llm.secret_scan import BASE_RULES, scan_secrets
from tidebook.llm.sharding import assign_shards, with_text_groups
from tidebook.llm.simhash import find_near_duplicates
from tidebook.llm.toxicity import fit_toxicity, score_toxicity
from tidebook.llm.word_bpe import WordTokenizer
from tidebook.sources.tables import get_parquet_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHARDS = 24
# Minimum score for a document to be classified as high quality, or as toxic.
THRESHOLD = 0.3
# (held-out fold, number of folds) for each classifier.
QUALITY_HOLDOUT, TOXICITY_HOLDOUT = (0, 5), (2, 4)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(get_parquet_path(folder, name))


def nearest_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for every 100th id, with components quantized to 1/1024."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document segment's position in the 2048-token training sequences and a checksum of its token ids."""
    return pack_with_checksums(read_table(spark, folder)).drop("ids")


def repeated_substring_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, folder).select("doc_id", "text"), window=100
    )
    num_bytes = F.length(text_bytes()).cast("bigint")
    return deduplicated.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and the document kept from that group."""
    return find_exact_duplicates(read_table(spark, folder)).drop("text_hash")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    groups = find_near_duplicates(
        read_table(spark, folder), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of the base rule matches, plus the spans matched by all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, training without the held-out fold's labels."""
    documents = read_table(spark, folder)
    return _verdicts(
        score_quality(documents, train_quality_model(documents, folder)),
        in_fold(*QUALITY_HOLDOUT),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    tokenizer = ByteTokenizer(get_tokenizer_path(BYTE_TOKENIZER))
    return decode_documents(
        encode_documents(read_table(spark, folder), tokenizer), tokenizer
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_to_bytes("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, training without the held-out fold's texts or labels."""
    documents = read_table(spark, folder)
    held_out = in_fold(*TOXICITY_HOLDOUT)
    model = fit_toxicity(
        documents.filter(~held_out),
        read_table(spark, folder, "labels").filter(~held_out),
    )
    return _verdicts(score_toxicity(documents, model), held_out)


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size. Identical texts share a shard."""
    grouped = with_text_groups(read_table(spark, folder))
    sharded = assign_shards(
        grouped.select(
            "doc_id", "size", "group", F.crc32(text_bytes()).alias("text_crc32")
        ),
        SHARDS,
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def train_quality_model(documents: DataFrame, folder: str) -> QualityModel:
    """Train a quality model on `documents` using the folder's labels, excluding those in the held-out fold."""
    labels = read_table(documents.sparkSession, folder, "labels")
    return fit_quality(documents, labels.filter(~in_fold(*QUALITY_HOLDOUT)))


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 word-BPE tokens, returning each segment with its ids and their CRC-32."""
    segments = pack_documents(
        documents, WordTokenizer(get_tokenizer_path(WORD_TOKENIZER)), END_OF_DOCUMENT
    )
    checksum = F.crc32(ids_to_bytes("ids")).alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _verdicts(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
