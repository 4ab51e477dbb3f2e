"""Gradient boosting on MLlib trees, with early stopping on the relative validation error.

MLlib's own booster supports neither warm starts nor patience, and scans all rows once per level of every tree.
Here MLlib learns the splits of several trees in shared scans of the current residuals. One more pass then fits each
tree's leaf values sequentially, accounting for all preceding trees, so every round is a true boosting step.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

from tidebook.config import TreeSettings
from tidebook.functions.sql import to_agg_columns
from tidebook.models.arrays import to_matrix, to_vector
from tidebook.models.trees import BoostedTrees, export_trees
from tidebook.sources.scratch import cached, checkpointed, zip_rows

# Per-task memory budget for split histograms. Several fits run concurrently and must fit in the default heap.
_HISTOGRAM_MB = 48
# Each checkpoint triggers an extra job. Passes between checkpoints cache their residuals during their first scan.
_PASSES_PER_CHECKPOINT = 2
# Add partial sums in sorted order so the total does not depend on task completion order.
_REPEATABLE_TOTAL = (
    "aggregate(array_sort(collect_list(total)), 0D, (sum, part) -> sum + part)"
)
_SUMMED_COUNTS = (
    "aggregate(collect_list(shared), array_repeat(0L, max(size(shared))), "
    "(sums, part) -> zip_with(sums, part, (sum, count) -> sum + count))"
)


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The model truncated to its best round, and the validation error of every round until training stopped."""

    trees: BoostedTrees
    errors: tuple[float, ...]


def split_learner(
    settings: TreeSettings, trees: int, earlier_trees: int = 0
) -> RandomForestRegressor:
    """Build the MLlib estimator for the next `trees` trees, each with its own sample of rows and features."""
    return RandomForestRegressor(
        numTrees=trees,
        bootstrap=False,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        subsamplingRate=settings.row_fraction,
        maxBins=settings.max_bins,
        maxMemoryInMB=_HISTOGRAM_MB,
        seed=settings.seed + earlier_trees,
    )


def boost(
    examples: DataFrame, settings: TreeSettings, tree_counts: Iterable[int]
) -> Iterator[BoostedTrees]:
    """Train incrementally on one target's examples, yielding the extended model after each pass.

    `tree_counts` must be non-decreasing, and its last value is the size of the final model. Earlier values only let
    training start before that size is known; they do not affect the trees.

    The first tree includes the mean label as the initial prediction. With empty input, the model predicts 0.
    Every other pass writes its residuals to a reliable checkpoint. Only the first checkpoint stores the feature
    vectors, which MLlib would otherwise build three times per pass, and it is retained until training ends. Later
    checkpoints store one value per row and are deleted as soon as the next one is written.
    """
    model_sizes = _iter_cumulative_tree_counts(tree_counts, settings.trees_per_pass)
    if examples.isEmpty():
        yield from (BoostedTrees.blank(num_trees, depth=0) for num_trees in model_sizes)
        return
    model = BoostedTrees.blank(0, settings.max_depth)
    residuals = examples.select("label", array_to_vector("features").alias("features"))
    features_df = None
    with ExitStack() as fit_stack, ExitStack() as residual_stack:
        for pass_index, num_trees in enumerate(model_sizes):
            if pass_index == _PASSES_PER_CHECKPOINT:
                checkpoint_df = fit_stack.enter_context(checkpointed(residuals))
                residuals, features_df = checkpoint_df.select(
                    "label"
                ), checkpoint_df.select("features")
            elif pass_index and pass_index % _PASSES_PER_CHECKPOINT == 0:
                with residual_stack.pop_all():
                    residuals = residual_stack.enter_context(checkpointed(residuals))
            elif features_df is not None:
                residuals = residual_stack.enter_context(cached(residuals))
            train_df = (
                residuals if features_df is None else zip_rows(residuals, features_df)
            )
            forest = split_learner(
                settings, num_trees - model.rounds, model.rounds
            ).fit(train_df)
            leaves_df = _with_leaves(train_df, forest)
            if features_df is not None:
                leaves_df = leaves_df.drop("features")
            trees = _with_leaf_values(
                leaves_df,
                export_trees(forest),
                settings.learning_rate,
                from_mean=not model.rounds,
            )
            model = model.followed_by(trees)
            yield model
            residuals = _subtract_predictions(leaves_df, trees)


def fit_trees(
    examples: DataFrame, settings: TreeSettings, rounds: int | Iterable[int]
) -> BoostedTrees:
    """Fit exactly `rounds` trees to one target's examples. `rounds` may also be an iterable of counts, as in `boost`."""
    return deque(
        boost(examples, settings, rounds if isinstance(rounds, Iterable) else [rounds]),
        maxlen=1,
    ).pop()


def fit_with_early_stopping(
    train_df: DataFrame,
    valid_df: DataFrame,
    settings: TreeSettings,
    round_limit: int,
    patience: int,
    progress: Callable[[int], None] | None = None,
) -> EarlyStoppingResult:
    """Boost until the validation error has not improved for `patience` rounds, or `round_limit` is reached.

    The validation set is scored only once the model has enough trees for training to be able to stop.
    After each evaluation, `progress` is called with the best tree count so far, which never decreases.
    """
    best_round = 1
    with closing(boost(train_df, settings, [round_limit])) as models:
        for model in models:
            if model.rounds >= min(best_round + patience, round_limit):
                errors = compute_error_curve(valid_df, model)
                best_round = find_best_round(errors, patience)
                if progress:
                    progress(best_round)
                if model.rounds >= best_round + patience:
                    break
    return EarlyStoppingResult(
        model.first(best_round), tuple(errors[: best_round + patience])
    )


def compute_error_curve(valid_df: DataFrame, trees: BoostedTrees) -> list[float]:
    """Compute the mean of |label - predicted| / |label| after each tree in one pass. Zero labels use a divisor of 1."""

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors, count = np.zeros(trees.rounds), 0
        for batch in batches:
            label = to_vector(batch["label"])
            denominator = np.where(label == 0, 1.0, np.abs(label))
            staged_predictions = accumulate(
                trees.contributions(to_matrix(batch["features"]))
            )
            errors += [
                np.sum(np.abs(label - predicted) / denominator)
                for predicted in staged_predictions
            ]
            count += len(label)
        yield pa.record_batch(
            {
                "position": np.arange(len(errors)),
                "total": errors,
                "examples": [count] * len(errors),
            }
        )

    partial_df = valid_df.select("label", "features").mapInArrow(
        sum_errors, "position bigint, total double, examples bigint"
    )
    mean_error_agg = to_agg_columns(
        error=f"try_divide({_REPEATABLE_TOTAL}, sum(examples))"
    )
    mean_errors = dict(partial_df.groupBy("position").agg(*mean_error_agg).collect())
    return [mean_errors.get(position) or 0.0 for position in range(trees.rounds)]


def find_best_round(errors: Sequence[float], patience: int) -> int:
    """Return the tree count with the lowest error, stopping after `patience` rounds without improvement."""
    best_index = 0
    for index, error in enumerate(errors):
        if index > best_index + patience:
            break
        if error < errors[best_index]:
            best_index = index
    return best_index + 1


def _iter_cumulative_tree_counts(
    tree_counts: Iterable[int], trees_per_pass: int
) -> Iterator[int]:
    """Yield the cumulative tree count for each full pass once it is required, then for any final partial pass."""
    scheduled = requested = 0
    for requested in tree_counts:
        while scheduled + trees_per_pass <= requested:
            scheduled += trees_per_pass
            yield scheduled
    if scheduled < requested:
        yield requested


def _with_leaves(
    residuals: DataFrame, forest: RandomForestRegressionModel
) -> DataFrame:
    """Add `leaves`, the row's left-to-right leaf index in each tree, without moving the features out of the JVM."""
    leaves_df = forest.setPredictionCol("").setLeafCol("leaves").transform(residuals)
    return leaves_df.select(
        "label", "features", vector_to_array("leaves").alias("leaves")
    )


def _with_leaf_values(
    leaves_df: DataFrame, trees: BoostedTrees, learning_rate: float, from_mean: bool
) -> BoostedTrees:
    """Set each leaf's value to the learning rate times its mean residual after all preceding trees."""
    statistics = _collect_leaf_statistics(leaves_df, trees)
    bounds = _leaf_bounds(trees)
    cooccurrences = [
        to_matrix(statistics["shared"][start:end]) for start, end in bounds
    ]
    leaf_sizes = np.concatenate([counts.diagonal() for counts in cooccurrences])
    residual_sums = to_vector(statistics["total"])
    base_score = (
        _to_node_layout(residual_sums, trees)[0].sum() / cooccurrences[0].trace()
        if from_mean
        else 0.0
    )
    residual_sums = residual_sums - base_score * leaf_sizes
    leaf_values = np.zeros(len(leaf_sizes))
    for (start, end), counts in zip(bounds, cooccurrences, strict=True):
        leaf_values[start:end] = (
            learning_rate
            * residual_sums[start:end]
            / np.maximum(leaf_sizes[start:end], 1)
        )
        residual_sums[start:] -= (counts * leaf_values[start:end, None]).sum(axis=0)
    node_values = _to_node_layout(leaf_values, trees)
    node_values[0] += base_score
    return replace(trees, value=node_values)


def _leaf_bounds(trees: BoostedTrees) -> list[tuple[int, int]]:
    """Return each tree's [start, end) range of leaf indices, with leaves numbered consecutively across all trees."""
    return list(pairwise(accumulate(trees.is_leaf.sum(axis=1).tolist(), initial=0)))


def _to_node_layout(leaf_values: np.ndarray, trees: BoostedTrees) -> np.ndarray:
    """Scatter per-leaf values into a (tree, node) array, with 0 for split nodes."""
    node_values = np.zeros(trees.value.shape)
    node_values[trees.is_leaf] = leaf_values
    return node_values


def _collect_leaf_statistics(leaves_df: DataFrame, trees: BoostedTrees) -> pa.Table:
    """Aggregate `_compute_partial_leaf_statistics` across partitions and collect the result, sorted by leaf."""
    schema = "leaf bigint, shared array<int>, total double"
    bounds = _leaf_bounds(trees)
    partial_df = leaves_df.select("label", "leaves").mapInArrow(
        lambda batches: _compute_partial_leaf_statistics(batches, bounds), schema
    )
    statistics_df = partial_df.groupBy("leaf").agg(
        *to_agg_columns(shared=_SUMMED_COUNTS, total=_REPEATABLE_TOTAL)
    )
    return statistics_df.toArrow().sort_by("leaf")


def _compute_partial_leaf_statistics(
    batches: Iterable[pa.RecordBatch], bounds: Sequence[tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    """Compute each leaf's residual sum and its row co-occurrence counts with the leaves of the same and later trees.

    Counts are emitted as one array per leaf, because one row per leaf pair would produce more rows than the input.
    """
    residual_sums = np.zeros(bounds[-1][1])
    cooccurrences = [
        np.zeros((end - start, len(residual_sums) - start), dtype=np.int64)
        for start, end in bounds
    ]
    for batch in batches:
        leaves = to_matrix(batch["leaves"]).T.astype(np.int64, order="C") + [
            [start] for start, _ in bounds
        ]
        label = to_vector(batch["label"])
        for tree, ((start, _), counts) in enumerate(
            zip(bounds, cooccurrences, strict=True)
        ):
            np.add.at(residual_sums, leaves[tree], label)
            flat_indices = leaves[tree:] + (
                (leaves[tree] - start) * counts.shape[1] - start
            )
            counts += np.bincount(flat_indices.ravel(), minlength=counts.size).reshape(
                counts.shape
            )
    for (start, end), counts in zip(bounds, cooccurrences, strict=True):
        offsets = np.arange(0, counts.size + 1, counts.shape[1])
        count_lists = pa.ListArray.from_arrays(
            offsets, pa.array(counts.ravel(), pa.int32())
        )
        yield pa.record_batch(
            {
                "leaf": np.arange(start, end),
                "shared": count_lists,
                "total": residual_sums[start:end],
            }
        )


def _subtract_predictions(leaves_df: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Subtract each row's leaf values, summed in tree order, from its label.

    The values are embedded as a single JSON string, since one literal per value would slow down query planning.
    """
    values_json = json.dumps(
        [
            value[is_leaf].tolist()
            for value, is_leaf in zip(trees.value, trees.is_leaf, strict=True)
        ]
    )
    contributions = f"zip_with(from_json('{values_json}', 'array<array<double>>'), leaves, (tree, leaf) -> tree[int(leaf)])"
    predicted = f"aggregate({contributions}, 0D, (sum, part) -> sum + part)"
    return leaves_df.selectExpr(
        f"label - {predicted} AS label", "* EXCEPT (label, leaves)"
    )
