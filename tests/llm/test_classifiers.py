"""Test the quality and toxicity classifiers on held-out documents. The low-quality text and toxic terms are synthetic."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tidebook.llm import queries
from tidebook.llm.learning import sigmoid
from tidebook.llm.network import calibrate_temperature, fit_network
from tidebook.llm.quality import (
    WORD_HASH_BUCKETS,
    fit_quality,
    learn_word_vectors,
    score_quality,
)
from tidebook.llm.toxicity import fit_toxicity, minimize_risk, score_toxicity
from tidebook.session import create_local_dataframe

CLASSIFIERS = [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]


def make_labels_df(spark, labels):
    rows = [
        {"doc_id": doc_id, "quality": label, "toxic": label} for doc_id, label in labels
    ]
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int, toxic int")


def generate_low_quality_text(seed):
    words = generate_text(seed, 60).split()
    return (
        " ".join(word + "@@" for word in words)
        if seed % 2
        else " ".join(sorted(words[:3] * 20))
    )


def generate_toxic_text(seed):
    return f"{generate_text(seed, 30)} {random.Random(seed).choice(['Zorblax', 'snarfwit!', 'quxhead'])} {generate_text(-seed, 30)}"


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(1).uniform(-1, 1, (1500, 2))
    labels = inputs.prod(axis=1) > 0
    network = fit_network(inputs[:1000], labels[:1000])
    assert np.mean((network.probabilities(inputs[1000:]) > 0.5) == labels[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    assert calibrate_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(spark):
    texts = [
        "red cats purr softly",
        "red lions purr softly",
        "old ships sail far",
        generate_text(1, 200),
    ]
    docs_df = documents(spark, enumerate(texts))
    vectors = learn_word_vectors(docs_df)
    cats, lions, ships = (
        vectors[zlib.crc32(word) % WORD_HASH_BUCKETS]
        for word in (b"cats", b"lions", b"ships")
    )
    assert cats @ lions > 0.3 > cats @ ships
    assert np.array_equal(vectors, learn_word_vectors(docs_df.coalesce(1)))


def test_class_prior_prevents_learning_unlabeled_positives_as_negative():
    is_labeled_positive = np.arange(1050) < 50
    has_feature = is_labeled_positive | (np.arange(1050) % 10 < 3)
    weights, bias = minimize_risk(
        np.zeros(has_feature.sum(), dtype=int),
        has_feature.astype(int),
        is_labeled_positive,
        1,
        prior=0.3,
    )
    assert sigmoid(weights[0] + bias) > 0.8 and sigmoid(bias) < 0.1


def test_quality_model_learns_from_bounded_sample(spark):
    docs_df = documents(
        spark,
        [
            (i, generate_low_quality_text(i) if i % 3 == 0 else generate_text(i, 60))
            for i in range(400)
        ],
    )
    model = fit_quality(
        docs_df,
        make_labels_df(spark, [(i, int(i % 3 > 0)) for i in range(300)]),
        max_examples=200,
    )
    held_out = score_quality(docs_df, model).where("doc_id >= 300").collect()
    assert all((row.score >= 0.5) == (row.doc_id % 3 > 0) for row in held_out)


def test_toxicity_model_learns_from_positive_labels_only(spark):
    docs_df = documents(
        spark,
        [
            (i, generate_toxic_text(i) if i % 5 == 0 else generate_text(i, 60))
            for i in range(1000)
        ],
    )
    model = fit_toxicity(
        docs_df, make_labels_df(spark, [(i, 1) for i in range(0, 400, 5)]), prior=0.2
    )
    assert all(
        (row.score >= 0.3) == (row.doc_id % 5 == 0)
        for row in score_toxicity(docs_df, model).collect()
    )
    long_doc_df = documents(
        spark, [(1, f"{generate_text(1, 30_000)} {generate_toxic_text(1)}")]
    )
    assert score_toxicity(long_doc_df, model).first().score >= 0.3


def test_toxicity_model_accounts_for_term_frequency(spark):
    def make_text(doc_id):
        term_count = {0: 3, 1: 1, 2: 1}.get(doc_id % 5, 0)
        return generate_text(doc_id, 60) + " zorblax" * term_count

    docs_df = documents(spark, [(i, make_text(i)) for i in range(1000)])
    model = fit_toxicity(
        docs_df, make_labels_df(spark, [(i, 1) for i in range(0, 400, 5)]), prior=0.2
    )
    assert all(
        (row.score >= 0.3) == (row.doc_id % 5 == 0)
        for row in score_toxicity(docs_df, model).collect()
    )


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_scores_depend_only_on_text_for_edge_case_documents_and_labels(
    spark, fit, score
):
    rows = make_edge_case_documents()
    docs_df = documents(spark, rows).selectExpr("*", "'old' AS score")
    labels_df = make_labels_df(
        spark,
        [
            (1, 0),
            (4, 1),
            (4, 1),
            (6, 0),
            (6, 1),
            (9, None),
            (None, 1),
            (11, 0),
            (999, 1),
        ],
    )
    result_df = score(docs_df, fit(docs_df, labels_df))
    assert_extra_columns_preserved(result_df)
    actual = result_df.collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert len({(row.text or "", row.score) for row in actual}) == len(
        {text or "" for _, text in rows}
    )


@pytest.mark.parametrize(
    ("fit", "score", "expected"), [(*CLASSIFIERS[0], 0.5), (*CLASSIFIERS[1], 0.0)]
)
def test_empty_training_data_produces_constant_model(spark, fit, score, expected):
    model = fit(documents(spark, []), make_labels_df(spark, []))
    assert score(documents(spark, []), model).collect() == []
    scored_df = score(documents(spark, [(1, "any text"), (2, None)]), model)
    assert [row.score for row in scored_df.collect()] == [expected] * 2


@pytest.mark.parametrize(
    ("report", "label", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 0, 5),
        (queries.toxicity_scores, "toxic", 2, 4),
    ],
)
def test_reports_are_accurate_on_held_out_labels(
    spark, sample_folder, report, label, fold, folds
):
    data_dir = Path(sample_folder).with_name("sf0.1")
    scores_df = report(spark, str(data_dir)).toPandas()
    assert scores_df.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scores_df.doc_id
    ]
    assert (scores_df.predicted == (scores_df.score >= 0.3)).all()
    eval_df = scores_df[scores_df.held_out].merge(
        pq.read_table(data_dir / "labels.parquet").to_pandas(), on="doc_id"
    )
    is_correct = eval_df.predicted == eval_df[label]
    assert (
        is_correct.mean() > 0.97
        and is_correct.groupby(eval_df[label]).mean().mean() > 0.9
    )
