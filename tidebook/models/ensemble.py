"""Weighted ensemble of two boosted-tree members and a ridge member, each fitted once per target across all series."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from queue import SimpleQueue
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidebook.config import ModelSettings, Timeline
from tidebook.functions.sql import to_select_exprs
from tidebook.models.arrays import equality_mask, to_matrix
from tidebook.models.boosting import (
    EarlyStoppingResult,
    fit_trees,
    fit_with_early_stopping,
)
from tidebook.models.ridge import ExampleMoments, Ridge, example_moments, fit_ridge
from tidebook.models.trees import BoostedTrees
from tidebook.operators.blending import (
    SCORE_COLUMNS,
    WEIGHT_COLUMNS,
    WEIGHT_GRID,
    Weights,
    score_weight_grid,
)
from tidebook.operators.joins import union_all
from tidebook.operators.training import IS_TRAIN, IS_VALID, examples, add_time_split
from tidebook.schemas import DATE, TARGET_COLUMNS
from tidebook.session import run_concurrently
from tidebook.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

# Member -> target -> fitted model.
Models = Mapping[str, Mapping[str, BoostedTrees | Ridge]]
# Called with a member, a target and the best number of trees so far.
ProgressCallback = Callable[[str, str, int], None]

TREE_MEMBERS = ("a", "b")
MEMBERS = (*TREE_MEMBERS, "ridge")
PREDICTION_COLUMNS = tuple(f"predicted_{member}" for member in MEMBERS)
SCORES_DDL = "member string, w1 int, w2 int, w3 int, purchase_score double, redeem_score double, total_score double"

_ALONE: dict[str, Weights] = {"a": (10, 0, 0), "b": (0, 10, 0), "ridge": (0, 0, 10)}

# Small inputs use up to two partitions; larger inputs use partitions of about 200 MB. Regardless of its size, each
# partition shuffles a full histogram for every node of every tree. Concurrent fits keep the remaining cores busy.
_SMALL_PARTITIONS = 2
_SMALL_PARTITION_ROWS = 25_000
_FULL_PARTITION_ROWS = 400_000


@dataclass(frozen=True)
class ValidationResult:
    """The members fitted on the training set, with validation scores for each member and for the best blend."""

    models: Models
    moments: ExampleMoments
    weights: Weights
    scores: list[dict[str, Any]]
    error_curves: Mapping[tuple[str, str], Sequence[float]]

    @property
    def rounds(self) -> dict[tuple[str, str], int]:
        """The tree count selected by early stopping, keyed by (member, target)."""
        return {
            (member, target): self.models[member][target].rounds
            for member in TREE_MEMBERS
            for target in TARGET_COLUMNS
        }


def checkpoint_examples(
    training_df: DataFrame, keys: Sequence[str], timeline: Timeline
) -> DataFrame:
    """Build examples from a stored training table and checkpoint them with deterministic partitioning and ordering.

    MLlib samples rows by partition and position, so fixing both makes training reproducible regardless of input file
    layout or cluster size. Each target has its own checkpoint, and a filter on `target` reads only that checkpoint.
    """
    train_count = add_time_split(training_df, timeline).filter(IS_TRAIN).count()
    if not train_count:
        logger.warning(
            "no series has a training day before %s, so validation predicts 0",
            timeline.valid_start,
        )
    min_partitions = min(
        math.ceil(train_count / _SMALL_PARTITION_ROWS), _SMALL_PARTITIONS
    )
    num_partitions = max(
        1, min_partitions, math.ceil(train_count / _FULL_PARTITION_ROWS)
    )

    def checkpoint_target(target: str) -> DataFrame:
        examples_df = examples(training_df, keys, timeline, [target])
        checkpoint_df = checkpoint(
            examples_df.drop("target")
            .repartition(num_partitions, *keys, DATE)
            .sortWithinPartitions(DATE, *keys)
        )
        return checkpoint_df.selectExpr("*", f"'{target}' AS target").selectExpr(
            *examples_df.columns
        )

    return union_all(
        run_concurrently(
            training_df.sparkSession,
            {target: partial(checkpoint_target, target) for target in TARGET_COLUMNS},
        ).values()
    )


def log_progress(member: str, target: str, rounds: int) -> None:
    logger.info(
        "member %s predicts %s best with %d trees so far", member, target, rounds
    )


def stop_trees_early(
    rows: DataFrame,
    settings: ModelSettings,
    members: Sequence[str] = TREE_MEMBERS,
    progress: ProgressCallback = log_progress,
) -> dict[tuple[str, str], EarlyStoppingResult]:
    """Fit each (member, target) pair concurrently on the training set, with early stopping on the validation set."""

    def fit(member: str, target: str) -> EarlyStoppingResult:
        train_df, valid_df = (
            rows.filter(f"target = '{target}' AND {split}")
            for split in (IS_TRAIN, IS_VALID)
        )
        tree_settings = settings.tree_members[member]
        callback = partial(progress, member, target)
        return fit_with_early_stopping(
            train_df,
            valid_df,
            tree_settings,
            settings.round_limit,
            settings.patience,
            callback,
        )

    jobs = {
        (member, target): partial(fit, member, target)
        for member in members
        for target in TARGET_COLUMNS
    }
    return run_concurrently(rows.sparkSession, jobs)


def predict_members(rows: DataFrame, models: Models) -> DataFrame:
    """Replace `features` with a `predicted_<member>` column per member, using the model for each row's target."""
    prediction_exprs = {f"predicted_{member}": "double(NULL)" for member in models}
    schema = (
        rows.drop("features").selectExpr("*", *to_select_exprs(prediction_exprs)).schema
    )
    column_names = schema.names

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch["features"])
            predicted = np.empty((len(models), len(features)))
            for target in TARGET_COLUMNS:
                mask = equality_mask(batch["target"], target)
                inputs = features[mask]
                predicted[:, mask] = [
                    by_target[target].predict(inputs) for by_target in models.values()
                ]
            yield pa.record_batch(
                [*batch.drop_columns("features").columns, *predicted],
                names=column_names,
            )

    return rows.mapInArrow(predict, schema)


def validate(
    rows: DataFrame, settings: ModelSettings, progress: ProgressCallback = log_progress
) -> ValidationResult:
    """Fit all six models on the training set, and select tree counts and blend weights on the validation set."""
    tree_job = partial(stop_trees_early, rows, settings, progress=progress)
    results = run_concurrently(
        rows.sparkSession,
        {"trees": tree_job, "moments": partial(example_moments, rows)},
    )
    models = _group_models_by_member(
        {key: result.trees for key, result in results["trees"].items()}
    )
    models["ridge"] = fit_ridge(results["moments"], ["train"], settings.ridge_penalty)

    predictions_df = predict_members(rows.filter(IS_VALID), models).withColumnRenamed(
        "label", "actual"
    )
    ranked_rows = score_weight_grid(
        predictions_df, (), PREDICTION_COLUMNS, (*WEIGHT_GRID, *_ALONE.values())
    ).collect()
    scores_by_weights = {
        (row.w1, row.w2, row.w3): row
        for row in sorted(ranked_rows, key=lambda row: row.score_rank)
    }
    best_weights = next(
        (weights for weights in scores_by_weights if weights in WEIGHT_GRID),
        WEIGHT_GRID[0],
    )
    scores = []
    for member, weights in (_ALONE | {"blend": best_weights}).items():
        metrics = {
            name: scores_by_weights[weights][name] if scores_by_weights else 0.0
            for name in SCORE_COLUMNS
        }
        scores.append(
            {
                "member": member,
                **dict(zip(WEIGHT_COLUMNS, weights, strict=True)),
                **metrics,
            }
        )
    error_curves = {key: result.errors for key, result in results["trees"].items()}
    return ValidationResult(
        models, results["moments"], best_weights, scores, error_curves
    )


def validate_and_refit(
    rows: DataFrame, settings: ModelSettings
) -> tuple[ValidationResult, Models]:
    """Run `validate` and refit all six models on the training and validation sets with the selected tree counts.

    The best tree count never decreases, so each refit runs concurrently with validation, training up to the best
    count reported so far. It produces the same trees as a sequential refit, and none are discarded.
    """
    round_queues = {
        (member, target): SimpleQueue()
        for member in TREE_MEMBERS
        for target in TARGET_COLUMNS
    }

    def publish_best_round(member: str, target: str, rounds: int) -> None:
        log_progress(member, target, rounds)
        round_queues[member, target].put(rounds)

    def run_validation() -> ValidationResult:
        try:
            return validate(rows, settings, publish_best_round)
        finally:
            for round_queue in round_queues.values():
                round_queue.put(None)

    def refit(member: str, target: str) -> BoostedTrees:
        tree_counts = iter(round_queues[member, target].get, None)
        return fit_trees(
            rows.filter(f"target = '{target}'"),
            settings.tree_members[member],
            tree_counts,
        )

    refit_jobs = {key: partial(refit, *key) for key in round_queues}
    results = run_concurrently(
        rows.sparkSession, {"validation": run_validation} | refit_jobs
    )
    validation = results.pop("validation")
    models = _group_models_by_member(results)
    models["ridge"] = fit_ridge(
        validation.moments, ["train", "valid"], settings.ridge_penalty
    )
    return validation, models


def _group_models_by_member(
    models: Mapping[tuple[str, str], BoostedTrees],
) -> dict[str, Mapping[str, BoostedTrees | Ridge]]:
    return {
        member: {target: models[member, target] for target in TARGET_COLUMNS}
        for member in TREE_MEMBERS
    }
