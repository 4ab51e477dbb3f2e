"""Training utilities shared by both classifiers: labels, held-out folds, bounded sampling and the optimizer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.documents import text_bytes
from tidebook.llm.frames import Materializer, broadcast_if_small


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo `num_folds`, equals `fold`. Null ids belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def resolve_labels(
    documents: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return one Boolean `label` per labelled id in `documents` by majority vote. Nulls are ignored; ties go to 1."""
    votes = labels.select("doc_id", F.col(label_col).cast("int").alias("vote")).dropna()
    majority_labels = votes.groupBy("doc_id").agg((F.avg("vote") >= 0.5).alias("label"))
    return majority_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )


def sample_ids(df: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample up to `sample_size` rows by a hash of doc_id, which must be unique."""
    return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)


def join_sample_texts(
    documents: DataFrame, sample: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Join each row of `sample` to its text as `bytes`, taking the minimum if a doc_id has several texts."""
    texts = documents.select("doc_id", text_bytes().alias("bytes")).join(
        broadcast_if_small(checkpoint(sample)), "doc_id"
    )
    return texts.groupBy(*sample.columns).agg(F.min("bytes").alias("bytes"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) with the default decay rates. Updates parameters in place."""

    def __init__(self, params: Sequence[np.ndarray], learning_rate: float) -> None:
        self._rate, self._steps = learning_rate, 0
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in params
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self._rate * np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
