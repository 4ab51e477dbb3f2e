"""A toxicity classifier trained without negative examples, using non-negative positive-unlabelled (nnPU) learning.

Unlabelled text is a mixture of toxic and non-toxic text in a known proportion, the class prior. The negative-class
loss can therefore be estimated as the loss on unlabelled text minus the contribution of toxic text. A flexible model
drives that estimate below zero by overfitting the positives; following Kiryo et al. (2017), training takes a gradient
ascent step on the estimate whenever it is negative.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.arrays import flatten_lists
from tidebook.llm.documents import iter_text_chunks, text_bytes
from tidebook.llm.frames import make_arrow_udf, configure_arrow_batch_size, workspace
from tidebook.llm.learning import (
    Adam,
    resolve_labels,
    sample_ids,
    sigmoid,
    join_sample_texts,
)

# Features are words and their prefixes (stems), which generalize across word forms in any language.
_STEM_BYTES = 6
# A stem gets an extra feature if it occurs at least twice and averages at least once per this many words. This
# distinguishes frequent use of an ambiguous word from an incidental occurrence in a long text.
_RECURRENCE_WINDOW_WORDS = 400
# Lowercase ASCII letters and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# Minimum log-likelihood ratio to select a term, comparing its rate in toxic text with its rate in all text.
_MIN_EVIDENCE = 5.0
_STEPS, _RATE, _PENALTY = 400, 0.1, 0.002


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over binary term features. `cues` maps each term to its index in `weights`."""

    cues: Mapping[bytes, int]
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability of each text, given as bytes."""
        feature_indices, counts = flatten_lists(
            _extract_feature_indices(self.cues, texts)
        )
        row_indices = np.repeat(np.arange(len(counts)), counts)
        return pa.array(
            sigmoid(
                np.bincount(row_indices, self.weights[feature_indices], len(counts))
                + self.bias
            )
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    prior: float | None = None,
    max_positives: int = 10_000,
    max_unlabelled: int = 50_000,
    max_cues: int = 8192,
) -> ToxicityModel:
    """Train on at most `max_positives` documents labelled toxic and `max_unlabelled` sampled from all documents.

    `labels` has a doc_id and the 0/1 column named by `label`. Zero labels are never used as negative examples: they
    only estimate `prior`, the toxic fraction of the corpus, and are not needed if it is given. Null labels and null
    or unknown ids are ignored, and examples are deduplicated by id. With no positive examples, every text scores 0.
    The model keeps the `max_cues` words and stems that are most predictive of toxicity.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the class prior must lie between 0 and 1")
    configure_arrow_batch_size(documents.sparkSession)
    with workspace(documents.sparkSession, "toxicity") as materializer:
        resolved_labels = materializer(resolve_labels(documents, labels, label))
        num_toxic, num_labelled = resolved_labels.agg(
            F.count_if("label"), F.count("*")
        ).first()
        if not num_toxic:
            return ToxicityModel({}, np.zeros(0), -np.inf)
        positives = sample_ids(
            resolved_labels.filter("label").toDF("doc_id", "positive"), max_positives
        )
        unlabelled = sample_ids(
            documents.select("doc_id").dropna().distinct(), max_unlabelled
        )
        sample = materializer(
            join_sample_texts(
                documents,
                positives.union(unlabelled.withColumn("positive", F.lit(False))),
                materializer,
            )
        )
        prior = num_toxic / (num_labelled + 1) if prior is None else prior
        vocabulary = _select_predictive_terms(sample, prior, max_cues)
        feature_indices = make_arrow_udf(
            partial(_extract_feature_indices, vocabulary), "array<int>"
        )("bytes").alias("cues")
        examples = sample.select("positive", "doc_id", feature_indices).toArrow()
    examples = examples.sort_by([("positive", "ascending"), ("doc_id", "ascending")])
    model_params = minimize_risk(
        *flatten_lists(examples["cues"]),
        examples["positive"].to_numpy(),
        len(vocabulary),
        prior,
    )
    return ToxicityModel(vocabulary, *model_params)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, into: str = "score"
) -> DataFrame:
    """Add each row's toxicity probability as column `into`. The score depends only on the row's full text.

    Every row is scored regardless of id or text length, so duplicate rows get the same score. Null and empty texts
    have no features and get the model's minimum score. Other columns pass through, and empty input returns no rows.
    """
    configure_arrow_batch_size(documents.sparkSession)
    return documents.withColumn(
        into, make_arrow_udf(model.scores, "double")(text_bytes())
    )


def minimize_risk(
    feature_indices: np.ndarray,
    counts: np.ndarray,
    is_positive: np.ndarray,
    num_features: int,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by minimizing the nnPU risk with sigmoid loss.

    `feature_indices` concatenates the active features of all examples, and `counts` gives the number per example.
    The risk is prior * loss(positives as toxic) + max(0, loss(unlabelled as non-toxic) - prior * loss(positives as
    non-toxic)), plus an L1 penalty on the weights.
    """
    row_indices = np.repeat(np.arange(len(counts)), counts)
    positive_coefs = np.where(is_positive, prior / np.count_nonzero(is_positive), 0.0)
    negative_coefs = np.where(
        is_positive, -positive_coefs, 1 / np.count_nonzero(~is_positive)
    )
    l1_penalty = _PENALTY * prior / np.sqrt(np.count_nonzero(is_positive))
    weights = np.zeros(num_features)
    bias = np.log([prior / (1 - prior)])
    optimizer = Adam([weights, bias], _RATE)
    for _ in range(_STEPS):
        # The sigmoid loss is score for a negative target and 1 - score for a positive target.
        scores = sigmoid(
            np.bincount(row_indices, weights[feature_indices], len(counts)) + bias
        )
        score_grads = (
            negative_coefs - positive_coefs
            if negative_coefs @ scores >= 0
            else -negative_coefs
        )
        logit_grads = score_grads * scores * (1 - scores)
        optimizer.step(
            [
                np.bincount(feature_indices, logit_grads[row_indices], num_features)
                + l1_penalty,
                logit_grads.sum(keepdims=True),
            ]
        )
        np.maximum(weights, 0.0, out=weights)
    return weights, float(bias[0])


def _extract_terms(text: bytes) -> set[bytes]:
    """Return a text's words, the stems of its long words (suffixed "-"), and its frequent stems (suffixed "+")."""
    words, stem_counts = set(), Counter()
    for chunk_words in map(
        bytes.split, iter_text_chunks(text.translate(_NORMALIZATION_TABLE))
    ):
        words.update(chunk_words)
        stem_counts.update(map(itemgetter(slice(_STEM_BYTES)), chunk_words))
    min_count = max(2, stem_counts.total() / _RECURRENCE_WINDOW_WORDS)
    stem_terms = [stem + b"-" for stem in stem_counts if len(stem) == _STEM_BYTES]
    return words.union(
        stem_terms,
        [stem + b"+" for stem, count in stem_counts.items() if count >= min_count],
    )


def _extract_feature_indices(cues: Mapping[bytes, int], texts: pa.Array) -> pa.Array:
    """Return the sorted indices of the vocabulary terms (`cues`) present in each text."""
    vocabulary = set(cues)
    feature_indices = [
        sorted(cues[term] for term in _extract_terms(text) & vocabulary)
        for text in texts.to_pylist()
    ]
    return pa.array(feature_indices, pa.list_(pa.int32()))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts_by_label = {True: Counter(), False: Counter()}
        for text, is_positive in zip(
            batch["bytes"].to_pylist(), batch["positive"].to_pylist(), strict=True
        ):
            counts_by_label[is_positive].update(_extract_terms(text))
        for is_positive, doc_freqs in counts_by_label.items():
            columns = {
                "term": pa.array(doc_freqs.keys(), pa.binary()),
                "texts": pa.array(doc_freqs.values(), pa.int64()),
            }
            yield pa.record_batch(
                {**columns, "positive": pa.repeat(is_positive, len(doc_freqs))}
            )


def _select_predictive_terms(
    sample: DataFrame, prior: float, max_terms: int
) -> dict[bytes, int]:
    """Build a vocabulary of the top terms by log-likelihood ratio, among those with estimated precision >= 0.5."""
    num_positives, num_unlabelled = sample.agg(
        F.count_if("positive"), F.count_if(~F.col("positive"))
    ).first()
    counts = sample.select("bytes", "positive").mapInArrow(
        _count_terms, "term binary, texts bigint, positive boolean"
    )
    observed = F.expr("sum(IF(positive, texts, 0))")
    expected = (F.expr("sum(IF(positive, 0, texts))") + 0.5) * (
        num_positives / (num_unlabelled + 1)
    )
    log_likelihood_ratio = observed * F.log(observed / expected) - (observed - expected)
    term_stats = counts.groupBy("term").agg(
        log_likelihood_ratio.alias("evidence"),
        (prior * observed / expected).alias("precision"),
    )
    predictive_terms = term_stats.filter(
        (F.col("precision") >= 0.5) & (F.col("evidence") >= _MIN_EVIDENCE)
    )
    top_terms = (
        predictive_terms.orderBy(F.desc("evidence"), "term").limit(max_terms).collect()
    )
    return {bytes(row.term): index for index, row in enumerate(top_terms)}
