"""Pack documents into training sequences, with similar documents next to each other.

Each document's tokens are feature-hashed into a vector, which is randomly projected to a few dimensions. The corpus
is sorted along a Hilbert curve in that space, and the resulting token stream is split every `sequence_length` tokens.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    offsets,
)
from tidebook.llm.documents import row_key, text_hash, sanitized_text
from tidebook.llm.expressions import evaluate_once
from tidebook.llm.frames import (
    make_arrow_udf,
    materialize,
    add_prefix_sums,
    configure_arrow_batch_size,
)
from tidebook.llm.hilbert import hilbert_keys
from tidebook.llm.word_bpe import WordTokenizer

_KEY_BITS = 60
_HASH_BITS = 16
# Fibonacci hashing: multiplying by 2^32 / golden ratio spreads consecutive token ids across the hash buckets.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROJECTION_SEED = 42


def compute_document_hilbert_keys(
    token_ids: np.ndarray, counts: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute each document's Hilbert key from the concatenated token ids and the per-document token counts."""
    buckets = (token_ids.astype(np.uint32) * _HASH_MULTIPLIER) >> np.uint32(
        32 - _HASH_BITS
    )
    doc_buckets = np.sort(
        np.repeat(np.arange(len(counts)) << _HASH_BITS, counts) | buckets
    )
    doc_idx, bucket_idx = np.divmod(
        doc_buckets[run_start_mask(doc_buckets)], 1 << _HASH_BITS
    )
    directions = np.random.default_rng(_PROJECTION_SEED).standard_normal(
        (dimensions, 1 << _HASH_BITS)
    )
    sums = np.column_stack(
        [
            np.bincount(doc_idx, direction[bucket_idx], len(counts))
            for direction in directions
        ]
    )
    projected = (
        sums
        / np.sqrt(np.maximum(np.bincount(doc_idx, minlength=len(counts)), 1))[:, None]
    )
    # A unit vector's projections are standard normal, so this logistic curve maps them almost uniformly onto the grid.
    bits = min(_KEY_BITS // dimensions, 32)
    return hilbert_keys(
        (((1 << bits) - 1) / (1 + np.exp(-1.7 * projected))).astype(np.int64), bits
    )


def pack_documents(
    documents: DataFrame,
    tokenizer: WordTokenizer,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
) -> DataFrame:
    """Pack the corpus into sequences and return one row per document segment in each sequence.

    The columns are doc_id, start (token offset in the document), length, doc_tokens, sequence_id (0-based), offset
    (in the sequence), curve_key and the segment's `ids`. Every document ends with `end_id`, so a null or empty text
    yields only that token. Only the last sequence can be short, and the result does not depend on partitioning.

    Documents with the same curve key are ordered by id, nulls first. Every row is packed, including duplicates, and a
    long text spans as many sequences as needed. Other columns are ignored; empty input gives an empty result.
    """
    if sequence_length < 1 or not 1 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"need a positive sequence length, and 1 to {_KEY_BITS} dimensions"
        )
    configure_arrow_batch_size(documents.sparkSession)
    id_type = np.dtype("<u2" if max(tokenizer.size - 1, end_id) < 1 << 16 else "<u4")
    tokenize = partial(_tokenize, tokenizer, end_id, id_type, dimensions)
    tokens = make_arrow_udf(
        tokenize, "packed_ids binary, doc_tokens bigint, curve_key bigint"
    )(sanitized_text())
    tokenized = documents.select(
        F.col("doc_id").cast("bigint"), text_hash(), tokens.alias("tokens")
    )
    tokenized = materialize(
        tokenized.select("doc_id", "text_hash", "tokens.*", row_key()), "tokenized"
    )

    sort_keys = ["curve_key", "doc_id", "text_hash", "row_key"]
    positions = add_prefix_sums(
        tokenized.drop("packed_ids"), sort_keys, {"position": F.col("doc_tokens")}
    )
    with_positions = tokenized.join(positions.select("row_key", "position"), "row_key")

    def build_segment(packed_ids: Column, sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length - F.col("position")
        start = F.greatest(sequence_start, F.lit(0))
        length = F.least(sequence_start + sequence_length, "doc_tokens") - start
        byte_offset, byte_length = (
            (num_tokens * id_type.itemsize).cast("int")
            for num_tokens in (start, length)
        )
        fields = {
            "start": start,
            "length": length,
            "sequence_id": sequence_id,
            "offset": start - sequence_start,
        }
        fields["packed"] = F.substring(packed_ids, byte_offset + 1, byte_length)
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    # Slice each document before exploding it, to avoid copying all of its token ids into every segment row.
    seq_ids = F.expr(
        f"sequence(position div {sequence_length}, (position + doc_tokens - 1) div {sequence_length})"
    )
    segments = evaluate_once(
        F.col("packed_ids"),
        lambda packed_ids: F.transform(
            seq_ids, lambda seq_id: build_segment(packed_ids, seq_id)
        ),
    )
    token_ids = make_arrow_udf(partial(_unpack_ids, id_type), "array<int>")(
        "packed"
    ).alias("ids")
    exploded = with_positions.select(
        "doc_id", "doc_tokens", "curve_key", F.inline(segments)
    )
    return exploded.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        token_ids,
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence: sequence_id, `ids`, the unpadded length, and each segment's doc_id and offset.

    A short sequence is padded to full length, unless its length is a power of two.
    """
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("parts"), F.sum("length").alias("length")
    )
    pad_length = (
        F.when(F.bit_count("length") == 1, 0)
        .otherwise(sequence_length - F.col("length"))
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.concat(
            F.flatten("parts.ids"), F.array_repeat(F.lit(pad_id), pad_length)
        ).alias("ids"),
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _tokenize(
    tokenizer: WordTokenizer,
    end_id: int,
    id_type: np.dtype,
    dimensions: int,
    texts: pa.Array,
) -> pa.Array:
    ids, counts = flatten_lists(tokenizer.encode(texts))
    terminated_ids = np.insert(ids.astype(id_type), offsets(counts)[1:], end_id)
    packed = pa.array(
        [
            tokens.tobytes()
            for tokens in np.split(terminated_ids, offsets(counts + 1)[1:-1])
        ],
        pa.binary(),
    )
    columns = [
        packed,
        pa.array(counts + 1, pa.int64()),
        pa.array(compute_document_hilbert_keys(ids, counts, dimensions)),
    ]
    return pa.StructArray.from_arrays(
        columns, ["packed_ids", "doc_tokens", "curve_key"]
    )


def _unpack_ids(id_type: np.dtype, packed: pa.Array) -> pa.Array:
    data, lengths = flatten_bytes(packed)
    return to_list_array(
        data.view(id_type).astype(np.int32), lengths // id_type.itemsize
    )
