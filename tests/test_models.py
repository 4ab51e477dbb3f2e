"""Tests for moments, ridge regression, boosted trees and early stopping on small datasets with known results."""

from __future__ import annotations

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import udf

from tests.support import day
from tidebook.config import TIMELINE, ModelSettings, TreeSettings
from tidebook.feature_names import FEATURES
from tidebook.models import boosting, ensemble
from tidebook.models.moments import Moments, compute_grouped_moments, standardize
from tidebook.models.ridge import Ridge
from tidebook.models.trees import export_trees
from tidebook.operators.training import build_training_table_from_inputs
from tidebook.schemas import CITY_KEYS, TARGET_COLUMNS
from tidebook.sources import files
from tidebook.sources.scratch import checkpoint, materialize
from tidebook.sources.tables import FundTables

SUBSAMPLED_TREE_SETTINGS = TreeSettings(max_depth=3, row_fraction=0.8)
SMALL_MODEL_SETTINGS = ModelSettings(
    TreeSettings(max_depth=2), SUBSAMPLED_TREE_SETTINGS, round_limit=2
)


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(1)
    features = np.column_stack([rng.normal(size=(600, 3)), np.full(600, 4.1)])
    return features, 5 + 3 * features[:, 0] + np.where(
        features[:, 1] > 0, 2, -2
    ) + rng.normal(size=600)


def make_examples_df(spark, features, labels):
    return checkpoint(
        spark.createDataFrame(
            pa.table({"features": features.tolist(), "label": labels})
        ).coalesce(2)
    )


@pytest.fixture(scope="module")
def training(spark, odd_folder):
    return materialize(
        build_training_table_from_inputs(
            FundTables.in_folder(spark, odd_folder), CITY_KEYS, TIMELINE
        ),
        "training",
    )


def test_moments_merge_across_many_partitions_without_precision_loss(spark):
    df = spark.range(1000, numPartitions=70)
    moments = compute_grouped_moments(
        df, "IF(id < 10, 'few', 'many')", "array(1e12 + id, double(-2 * id), 4.1D)"
    )
    values = np.arange(10, 1000)
    assert moments["few"].count == 10
    assert moments["many"].mean == pytest.approx(
        [1e12 + values.mean(), -2 * values.mean(), 4.1]
    )
    assert moments["many"].deviation.tolist() == [
        pytest.approx(values.std()),
        pytest.approx(2 * values.std()),
        0,
    ]
    assert moments["many"].products[0, 1] == pytest.approx(
        -2 * values.var() * len(values)
    )


def test_standardize_uses_statistics_from_filtered_rows_only(spark):
    df = spark.range(3).selectExpr(
        "id", "double(id) * -2 AS x", "IF(id < 2, 0.1D, 9D) AS constant"
    )
    assert sorted(standardize(df, ["x", "constant"], "id < 2").collect()) == [
        (0, 1, 0),
        (1, -1, 0),
        (2, -3, 0),
    ]


def test_ridge_matches_mllib(spark, points):
    features, labels = points[0][:, :3], points[1]
    moments = Moments.of(np.column_stack([features, labels]))
    ridge = Ridge.solve(moments, penalty=100)
    vectors_df = make_examples_df(spark, features, labels).withColumn(
        "features", array_to_vector("features")
    )
    mllib_model = LinearRegression(
        solver="normal", regParam=100 * labels.std() / len(labels)
    ).fit(vectors_df)
    assert ridge.predict(features) == pytest.approx(
        features @ mllib_model.coefficients.toArray() + mllib_model.intercept
    )
    assert ridge.r_squared(moments) == pytest.approx(mllib_model.summary.r2)


def test_ridge_ignores_constant_feature(points):
    features, labels = points
    ridge = Ridge.solve(Moments.of(np.column_stack([features, labels])), penalty=100)
    assert (ridge.deviation[3], ridge.coefficients[3]) == (0, 0)
    assert (
        ridge.predict(features + [0, 0, 0, 99]).tolist()
        == ridge.predict(features).tolist()
    )


def test_exported_tree_predictions_match_mllib(spark, points):
    vectors_df = make_examples_df(spark, *points).withColumn(
        "features", array_to_vector("features")
    )
    model = boosting.split_learner(SUBSAMPLED_TREE_SETTINGS, 4).fit(vectors_df)
    expected = [row.prediction for row in model.transform(vectors_df).collect()]
    assert export_trees(model).predict(points[0]) / 4 == pytest.approx(
        expected, rel=1e-12
    )


def test_leaf_values_equal_mean_residual_times_learning_rate(spark, points):
    features, labels = points
    trees = boosting.fit_trees(
        make_examples_df(spark, *points), TreeSettings(max_depth=4, trees_per_pass=3), 7
    )
    first_contribution, *later_contributions = trees.contributions(features)
    residual = labels - labels.mean()
    for contribution, leaves in zip(
        [first_contribution - labels.mean(), *later_contributions],
        trees.leaves(features),
        strict=True,
    ):
        for leaf in np.unique(leaves):
            assert (leaves == leaf).sum() >= 10
            assert contribution[leaves == leaf] == pytest.approx(
                0.05 * residual[leaves == leaf].mean()
            )
        residual = residual - contribution
    assert trees.rounds == 7


@pytest.mark.parametrize(
    ("errors", "best"),
    [
        ([3, 2, 1], 3),
        ([1, 1, 1], 1),
        ([2, 3, 1], 3),
        ([2, 3, 3, 1], 1),
        ([3, 2, 2, 1, 4, 4, 0], 4),
        ([5], 1),
    ],
)
def test_find_best_round_respects_patience(errors, best):
    assert boosting.find_best_round(errors, patience=2) == best


def test_boosting_fits_each_tree_once_until_early_stopping(spark, points, monkeypatch):
    features, labels = points
    stump_settings = TreeSettings(max_depth=1, feature_fraction=1, trees_per_pass=3)
    train_df = make_examples_df(spark, features, labels)
    # Use the first four trees' predictions as validation labels, so the error is zero at round 4.
    validation_df = make_examples_df(
        spark,
        features,
        boosting.fit_trees(train_df, stump_settings, 4).predict(features),
    )
    checkpoints_before = files.list_names(spark, spark.sparkContext.getCheckpointDir())
    monkeypatch.setattr(boosting, "split_learner", Mock(wraps=boosting.split_learner))
    result = boosting.fit_with_early_stopping(
        train_df, validation_df, stump_settings, round_limit=2000, patience=4
    )
    assert (result.trees.rounds, len(result.errors), result.errors[3]) == (4, 8, 0)
    assert [call.args[1:] for call in boosting.split_learner.call_args_list] == [
        (3, 0),
        (3, 3),
        (3, 6),
    ]
    assert set(files.list_names(spark, spark.sparkContext.getCheckpointDir())) <= set(
        checkpoints_before
    )


def test_incremental_round_counts_fit_same_model_without_extra_trees(
    spark, points, monkeypatch
):
    examples_df = make_examples_df(spark, *points)
    settings = TreeSettings(max_depth=2, row_fraction=0.8, trees_per_pass=2)
    expected = boosting.fit_trees(examples_df, settings, 5)
    monkeypatch.setattr(boosting, "split_learner", Mock(wraps=boosting.split_learner))
    completed_passes = []

    def generate_round_counts():
        for count in (1, 3, 3, 5):
            yield count
            completed_passes.append(boosting.split_learner.call_count)

    trees = boosting.fit_trees(examples_df, settings, generate_round_counts())
    assert completed_passes == [0, 1, 1, 2]
    assert [call.args[1:] for call in boosting.split_learner.call_args_list] == [
        (2, 0),
        (2, 2),
        (1, 4),
    ]
    assert trees.predict(points[0]).tolist() == expected.predict(points[0]).tolist()


def test_validation_failure_aborts_pending_refits(spark, points, monkeypatch):
    monkeypatch.setattr(
        ensemble, "validate", Mock(side_effect=RuntimeError("validation failed"))
    )
    with pytest.raises(RuntimeError, match="validation failed"):
        ensemble.validate_and_refit(
            make_examples_df(spark, *points).selectExpr("*", "'redeem' AS target"),
            SMALL_MODEL_SETTINGS,
        )


def test_models_trained_on_empty_input_predict_zero(training):
    empty_df = ensemble.checkpoint_examples(training.limit(0), CITY_KEYS, TIMELINE)
    validation, models = ensemble.validate_and_refit(empty_df, SMALL_MODEL_SETTINGS)
    assert validation.weights == (1, 1, 8)
    assert [
        models[member]["redeem"].predict(np.ones((1, 55)))[0]
        for member in ensemble.MEMBERS
    ] == [0, 0, 0]


def test_leaf_value_memory_is_not_quadratic_in_node_count(spark, points):
    examples_df = make_examples_df(spark, *points)
    tracemalloc.start()
    try:
        trees = boosting.fit_trees(examples_df, TreeSettings(max_depth=6), 20)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * trees.value.size**2


def test_year_of_city_examples_uses_two_partitions(spark):
    value_exprs = [f"0D AS {name}" for name in (*TARGET_COLUMNS, *FEATURES)]
    date_expr = "date_add(DATE '2013-08-01', int(id % 365)) AS report_date"
    training_df = spark.range(140 * 365, numPartitions=2).selectExpr(
        "int(id / 365) AS city", date_expr, *value_exprs
    )
    examples_df = ensemble.checkpoint_examples(training_df, CITY_KEYS, TIMELINE).filter(
        "target = 'redeem'"
    )
    assert examples_df.count() == 140 * 365
    assert examples_df.selectExpr("spark_partition_id()").distinct().count() == 2


def test_features_are_vectorized_once_across_passes(spark, points, monkeypatch):
    monkeypatch.setattr(boosting, "array_to_vector", Mock(wraps=array_to_vector))
    trees = boosting.fit_trees(
        make_examples_df(spark, *points), TreeSettings(max_depth=1, trees_per_pass=1), 3
    )
    assert (trees.rounds, boosting.array_to_vector.call_count) == (3, 1)


def test_fit_does_not_send_features_to_python_workers(spark, points, monkeypatch):
    examples_df = make_examples_df(spark, *points)
    original_map_in_arrow = type(examples_df).mapInArrow
    sent_columns = []

    def spy_map_in_arrow(df, *args):
        sent_columns.append(df.columns)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(examples_df), "mapInArrow", spy_map_in_arrow)
    boosting.fit_trees(examples_df, TreeSettings(max_depth=2, trees_per_pass=2), 4)
    assert sent_columns == [["label", "leaves"]] * 2


def test_fit_checkpoints_every_other_pass_without_changing_predictions(
    spark, points, monkeypatch
):
    examples_df = make_examples_df(spark, *points)
    settings = TreeSettings(max_depth=2, row_fraction=0.8, trees_per_pass=2)
    monkeypatch.setattr(boosting, "checkpointed", Mock(wraps=boosting.checkpointed))
    trees = boosting.fit_trees(examples_df, settings, 9)
    assert boosting.checkpointed.call_count == 2
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 1)
    assert (
        trees.predict(points[0]).tolist()
        == boosting.fit_trees(examples_df, settings, 9).predict(points[0]).tolist()
    )


def test_fit_shuffles_one_row_per_partition_and_leaf(spark, points, monkeypatch):
    examples_df = make_examples_df(spark, *points)
    original_group_by = type(examples_df).groupBy
    input_row_counts = []

    def spy_group_by(df, *keys):
        input_row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(examples_df), "groupBy", spy_group_by)
    trees = boosting.fit_trees(examples_df, TreeSettings(max_depth=4), 20)
    assert input_row_counts == [
        examples_df.rdd.getNumPartitions() * trees.is_leaf.sum()
    ]


def test_fit_checkpoints_features_once_and_keeps_residuals_aligned(
    spark, points, monkeypatch
):
    examples_df = checkpoint(make_examples_df(spark, *points).repartition(5, "label"))
    settings = TreeSettings(max_depth=2, row_fraction=0.8, trees_per_pass=2)
    checkpoints_before = files.list_names(spark, spark.sparkContext.getCheckpointDir())
    monkeypatch.setattr(boosting, "checkpointed", Mock(wraps=boosting.checkpointed))
    trees = boosting.fit_trees(examples_df, settings, 13)
    checkpointed_columns = [
        call.args[0].columns for call in boosting.checkpointed.call_args_list
    ]
    assert checkpointed_columns == [["label", "features"], ["label"], ["label"]]
    assert set(files.list_names(spark, spark.sparkContext.getCheckpointDir())) <= set(
        checkpoints_before
    )
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 99)
    assert (
        trees.predict(points[0]).tolist()
        == boosting.fit_trees(examples_df, settings, 13).predict(points[0]).tolist()
    )


def test_later_trees_are_traversed_once_for_leaf_values_and_once_for_residuals(
    spark, points, monkeypatch
):
    original_with_leaves = boosting._with_leaves
    traversal_counters = []

    def spy_with_leaves(df, forest):
        counter = spark.sparkContext.accumulator(0)
        traversal_counters.append(counter)
        leaves_df = original_with_leaves(df, forest)
        counting_udf = udf(
            lambda leaves: counter.add(1) or leaves, leaves_df.schema["leaves"].dataType
        )
        return leaves_df.withColumn("leaves", counting_udf("leaves"))

    monkeypatch.setattr(boosting, "_with_leaves", spy_with_leaves)
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    boosting.fit_trees(
        make_examples_df(spark, *points),
        TreeSettings(max_depth=2, trees_per_pass=2),
        12,
    )
    assert [counter.value for counter in traversal_counters[2:-1]] == [
        2 * len(points[1])
    ] * 3
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before
