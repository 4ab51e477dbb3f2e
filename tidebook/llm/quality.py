"""A quality classifier: random-indexing word vectors, pooled per document, feed a calibrated two-layer network."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.arrays import run_start_mask, flatten_lists, to_list_array
from tidebook.llm.documents import iter_text_chunks, text_bytes
from tidebook.llm.frames import (
    make_arrow_udf,
    unique_column_name,
    configure_arrow_batch_size,
    workspace,
)
from tidebook.llm.learning import resolve_labels, sample_ids, join_sample_texts
from tidebook.llm.network import Network, fit_network

# Words are hashed into this many buckets, which caps the model at 4 MB regardless of corpus size.
WORD_HASH_BUCKETS = 1 << 14
DIMENSIONS = 64
_INDEX_SIGNS = (1, -1, 1, -1)
_INDEX_SEED = 42
# Runs of punctuation count as words and case is preserved, since both are strong quality signals.
_WORD_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\x80-\xff\s]+")
# Smoothing term added to the word count when averaging, so that short texts do not get extreme feature values.
_NEUTRAL_WORDS = 8
_SIMILARITY_LAGS = (1, 2, 3)
_WORDS_PER_BATCH = 1 << 14
_NUM_FEATURES = DIMENSIONS + len(_SIMILARITY_LAGS) + 3


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: Network

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text, given as bytes, is high quality."""
        return pa.array(
            self.network.probabilities(
                extract_pooled_features(self.word_vectors, texts)
            )
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
) -> QualityModel:
    """Learn word vectors from all documents and train the network on at most `max_examples` labelled ones.

    `labels` has a doc_id and the 0/1 column `label`; the caller must exclude held-out rows. Null labels and labels
    for unknown or null ids are ignored, and duplicate ids count as one example. Unless both classes are present,
    every text is scored with the smoothed positive rate, which is 0.5 if there are no examples.
    """
    configure_arrow_batch_size(documents.sparkSession)
    vectors = learn_word_vectors(documents)

    def featurize(texts: pa.Array) -> pa.Array:
        return to_list_array(
            extract_pooled_features(vectors, texts).ravel(),
            [_NUM_FEATURES] * len(texts),
        )

    with workspace(documents.sparkSession, "quality") as materialize_temp:
        sample = join_sample_texts(
            documents,
            sample_ids(resolve_labels(documents, labels, label), max_examples),
            materialize_temp,
        )
        pooled = sample.select(
            "doc_id",
            "label",
            make_arrow_udf(featurize, "array<double>")("bytes").alias("features"),
        )
        examples = pooled.toArrow().sort_by("doc_id")
    features = flatten_lists(examples["features"])[0].reshape(-1, _NUM_FEATURES)
    return QualityModel(vectors, fit_network(features, examples["label"].to_numpy()))


def score_quality(
    documents: DataFrame, model: QualityModel, into: str = "score"
) -> DataFrame:
    """Add the calibrated probability that each document is high quality, based only on its full text.

    Every row is scored regardless of id or text length, so duplicate rows get the same score. A null text is scored
    as an empty string. Other columns pass through, and empty input gives an empty result.
    """
    configure_arrow_batch_size(documents.sparkSession)
    return documents.withColumn(
        into, make_arrow_udf(model.scores, "double")(text_bytes())
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving the input schema."""
    score_col = unique_column_name(documents, "quality_score")
    return (
        score_quality(documents, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def learn_word_vectors(documents: DataFrame) -> np.ndarray:
    """Learn a unit vector per word bucket, combining its sparse random index vector with the sum of its neighbours'.

    The sums are integers, so they do not depend on partitioning. Each task pre-aggregates and shuffles one table.
    """
    columns = [f"sum_{dimension}" for dimension in range(DIMENSIONS)]
    nonzero_dims = (
        np.random.default_rng(_INDEX_SEED)
        .random((WORD_HASH_BUCKETS, DIMENSIONS))
        .argsort(axis=1)[:, : len(_INDEX_SIGNS)]
    )

    def sum_context_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((WORD_HASH_BUCKETS, DIMENSIONS), dtype=np.int64)
        for batch in batches:
            hashed_texts = [_hash_words(text) for text in batch[0].to_pylist()]
            left, right = (
                np.concatenate([ids[part] for ids in hashed_texts])
                for part in (np.s_[:-1], np.s_[1:])
            )
            for row_offsets, neighbours in (
                (left * DIMENSIONS, right),
                (right * DIMENSIONS, left),
            ):
                for dims, sign in zip(nonzero_dims.T, _INDEX_SIGNS, strict=True):
                    np.add.at(sums.reshape(-1), row_offsets + dims[neighbours], sign)
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *sums[nonzero_buckets].T], ["word_row", *columns]
        )

    schema = ", ".join(f"{name} bigint" for name in ["word_row", *columns])
    totals = (
        documents.select(text_bytes())
        .mapInArrow(sum_context_vectors, schema)
        .groupBy("word_row")
        .sum(*columns)
    )
    buckets, *sums = (column.to_numpy() for column in totals.toArrow().columns)
    context_vectors, index_vectors = np.zeros((2, WORD_HASH_BUCKETS, DIMENSIONS))
    context_vectors[buckets] = _l2_normalize(np.column_stack(sums))
    # Subtract the mean: the shared component comes from the most frequent words and is not discriminative.
    context_vectors[buckets] -= context_vectors.sum(axis=0) / max(len(buckets), 1)
    np.put_along_axis(index_vectors, nonzero_dims, _INDEX_SIGNS, axis=1)
    return _l2_normalize(
        _l2_normalize(context_vectors) + _l2_normalize(index_vectors)
    ).astype(np.float32)


def extract_pooled_features(word_vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Compute each text's mean word vector and its norm, lagged word similarities, repetition rate and log length."""
    features = np.empty((len(texts), _NUM_FEATURES))
    for feature_row, text in zip(features, texts.to_pylist(), strict=True):
        buckets = _hash_words(text)
        vector_sum = np.zeros(DIMENSIONS)
        similarities = np.zeros(len(_SIMILARITY_LAGS))
        for start in range(0, len(buckets), _WORDS_PER_BATCH):
            vectors = word_vectors[
                buckets[start : start + _WORDS_PER_BATCH + max(_SIMILARITY_LAGS)]
            ]
            vector_sum += vectors[:_WORDS_PER_BATCH].sum(axis=0)
            lagged_vectors = (
                vectors[lag : lag + _WORDS_PER_BATCH] for lag in _SIMILARITY_LAGS
            )
            similarities += [
                np.vdot(vectors[: len(lagged)], lagged) for lagged in lagged_vectors
            ]
        smoothed_len = len(buckets) + _NEUTRAL_WORDS
        num_repeats = len(buckets) - np.count_nonzero(run_start_mask(np.sort(buckets)))
        feature_row[:DIMENSIONS] = vector_sum / smoothed_len
        feature_row[DIMENSIONS:] = [
            *similarities / smoothed_len,
            np.linalg.norm(vector_sum) / smoothed_len,
            num_repeats / smoothed_len,
            np.log(smoothed_len) / 10,
        ]
    return features


def _hash_words(text: bytes) -> np.ndarray:
    words = chain.from_iterable(map(_WORD_PATTERN.findall, iter_text_chunks(text)))
    return np.fromiter(map(crc32, words), dtype=np.int64) % WORD_HASH_BUCKETS


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
