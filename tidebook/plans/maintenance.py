"""Incremental table maintenance for late-arriving and corrected ledger rows.

Each store is built once from the ledger and then accepts any number of update batches. Applying a batch writes only
the changed rows, is idempotent, and can be interrupted at any point without data loss. Run `compact` as a separate
job whenever reads become slow.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tidebook.config import TIMELINE, Timeline
from tidebook.functions.dates import date_between, month_start
from tidebook.functions.sql import to_agg_columns, to_select_exprs
from tidebook.operators.joins import join_null_safe
from tidebook.operators.ledger import (
    deduplicate_and_join_profile,
    deduplicate_ledger,
    filter_to_history,
)
from tidebook.operators.rollup import aggregate_measures
from tidebook.operators.series import build_account_series
from tidebook.operators.updates import (
    KEY_NOT_NULL,
    KEY,
    TRACKED_AMOUNTS,
    TRACKED_MEANS,
    changed_features,
    rejected_updates,
    compute_segment_deltas,
    add_tracked_features,
    winning_updates,
)
from tidebook.schemas import (
    AMOUNT_TYPE,
    USER_KEYS,
    DATE,
    LEDGER,
    LEDGER_UPDATES,
    PROFILE,
    TARGET_COLUMNS,
    TOTAL_TYPE,
    USER_ID,
    TableSchema,
)
from tidebook.session import get_shuffle_partitions, run_concurrently
from tidebook.sources.scratch import materialize, staged
from tidebook.sources.versioned import VersionedTable
from tidebook.sources.warehouse import MissingInputError, Warehouse

MONTHLY_LEDGER = "ledger_by_month"
_MONTH_EXPR = f"{month_start()} AS month"


def publish_ledger(ledger: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the deduplicated ledger, partitioned by month. Every task writes to every month, which avoids skew."""
    return warehouse.write(
        MONTHLY_LEDGER,
        deduplicate_ledger(ledger).selectExpr("*", _MONTH_EXPR),
        ["month"],
    )


def republish_month(ledger: DataFrame, warehouse: Warehouse, month: date) -> DataFrame:
    """Overwrite one month's partition of the published ledger from `ledger`, and return the whole table."""
    if not warehouse.has(MONTHLY_LEDGER):
        raise MissingInputError(f"no ledger has been published in {warehouse.root}")
    first_day = month.replace(day=1)
    last_day = (first_day + timedelta(days=31)).replace(day=1) - timedelta(days=1)
    month_rows = deduplicate_ledger(ledger.filter(date_between(first_day, last_day)))
    return warehouse.replace_partitions(
        MONTHLY_LEDGER, month_rows.selectExpr("*", _MONTH_EXPR), ["month"]
    )


class LedgerStore:
    """The ledger with updates merged in, one row per user and date, and a quarantine for updates with a null key.

    Each row records the update that wrote it, so an older update arriving out of order cannot overwrite it.
    `was_booked` indicates whether the key existed in the original ledger.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        schema = TableSchema(
            "ledger", {**LEDGER_UPDATES.columns, "was_booked": "boolean"}, LEDGER.key
        )
        self.ledger = VersionedTable(
            warehouse,
            schema,
            KEY,
            partial(winning_updates, was_booked="bool_or(was_booked)"),
        )
        self.quarantine = VersionedTable(
            warehouse, replace(LEDGER_UPDATES, name="rejected_updates")
        )

    def build(self, ledger: DataFrame) -> None:
        """Rebuild the store from the deduplicated ledger."""
        metadata_exprs = {
            "update_id": "bigint(NULL)",
            "received_at": "timestamp(NULL)",
            "was_booked": "true",
        }
        self.quarantine.clear()
        self.ledger.replace(
            deduplicate_ledger(ledger).selectExpr("*", *to_select_exprs(metadata_exprs))
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of updates into the ledger, and quarantine those with a null key."""
        jobs = {
            "merge": lambda: self.ledger.upsert(
                winning_updates(updates).selectExpr("*", "false AS was_booked")
            ),
            "reject": lambda: self.quarantine.upsert(rejected_updates(updates)),
        }
        run_concurrently(updates.sparkSession, jobs)

    def compact(self) -> None:
        self.ledger.compact()
        self.quarantine.compact()


class TotalsStore:
    """Daily flows and user counts per profile segment, with the original ledger's totals in the `_before` columns.

    A day is restated as its original totals plus the net delta of all updates so far, never by incrementing its
    previous totals. This prevents double counting, and the ledger only needs lookups rather than re-aggregation.
    """

    _MEASURES = {**dict.fromkeys(TARGET_COLUMNS, TOTAL_TYPE), "users": "bigint"}

    def __init__(
        self, warehouse: Warehouse, keys: Sequence[str], timeline: Timeline = TIMELINE
    ) -> None:
        self._keys = keys
        self._timeline = timeline
        self._corrections = _CorrectionLog(warehouse, "totals_corrections", timeline)
        before_columns = {
            f"{name}_before": sql_type for name, sql_type in self._MEASURES.items()
        }
        columns = (
            {key: PROFILE.columns[key] for key in keys}
            | {DATE: "date"}
            | self._MEASURES
            | before_columns
        )
        self.totals = VersionedTable(
            warehouse, TableSchema("daily_totals", columns, key=(*keys, DATE))
        )
        self._flows = VersionedTable(
            warehouse, LEDGER.narrowed("booked_flows", TARGET_COLUMNS), USER_KEYS
        )
        self._segments = VersionedTable(
            warehouse, PROFILE.narrowed("user_segments", keys), USER_KEYS
        )

    def build(self, ledger: DataFrame, profile: DataFrame) -> None:
        """Rebuild the totals from the ledger. Its flows and the user segments are also stored, bucketed by user."""
        flows = deduplicate_and_join_profile(
            filter_to_history(ledger, self._timeline).select(*KEY, *TARGET_COLUMNS)
        )
        jobs = {
            "flows": partial(self._flows.replace, flows),
            "segments": partial(
                self._segments.replace, profile.select(USER_ID, *self._keys)
            ),
            "corrections": self._corrections.table.clear,
        }
        run_concurrently(ledger.sparkSession, jobs)
        totals = aggregate_measures(
            self._with_segment(self._flows.read()),
            self._keys,
            [*TARGET_COLUMNS, "active_users"],
        )
        before_exprs = to_select_exprs(
            {f"{name}_before": name for name in self._MEASURES}
        )
        self.totals.replace(
            totals.withColumnRenamed("active_users", "users").selectExpr(
                "*", *before_exprs
            )
        )

    def apply(self, updates: DataFrame) -> DataFrame:
        """Restate and return the totals for each segment and date affected by the updates."""
        join_keys = [*self._keys, DATE]
        self._corrections.add(updates)
        affected_keys = (
            self._with_segment(updates.filter(KEY_NOT_NULL).select(*KEY).distinct())
            .select(*join_keys)
            .distinct()
        )
        corrections = join_null_safe(
            self._with_segment(self._corrections.table.read()),
            affected_keys,
            join_keys,
            "left_semi",
        )
        measure_exprs = {}
        for name, sql_type in self._MEASURES.items():
            measure_exprs[f"{name}_before"] = f"coalesce({name}_before, 0)"
            measure_exprs[name] = (
                f"cast(coalesce({name}_before, 0) + {name} AS {sql_type})"
            )
        with staged(corrections, "winners") as latest_updates:
            deltas = compute_segment_deltas(
                self._flows.read(only=latest_updates), latest_updates, self._keys
            )
            joined = join_null_safe(
                deltas, self.totals.read().drop(*self._MEASURES), join_keys, "left"
            )
            restated = materialize(
                joined.selectExpr(*join_keys, *to_select_exprs(measure_exprs)),
                "restated_days",
            )
        self.totals.upsert(restated)
        return restated

    def compact(self) -> None:
        self._corrections.table.compact()
        self.totals.compact()

    def _with_segment(self, df: DataFrame) -> DataFrame:
        return df.join(self._segments.read(), USER_ID, "left")


class FeatureStore:
    """Each account's daily series with lags and rolling means. `days_per_bucket` is the target row count per task."""

    def __init__(
        self,
        warehouse: Warehouse,
        timeline: Timeline = TIMELINE,
        days_per_bucket: int = 500_000,
    ) -> None:
        self._timeline = timeline
        self._days_per_bucket = days_per_bucket
        self._corrections = _CorrectionLog(warehouse, "feature_corrections", timeline)
        feature_columns = dict.fromkeys(TRACKED_AMOUNTS, AMOUNT_TYPE) | dict.fromkeys(
            TRACKED_MEANS, "double"
        )
        schema = TableSchema(
            "account_features",
            {USER_ID: "bigint", DATE: "date"} | feature_columns,
            LEDGER.key,
        )
        self.features = VersionedTable(warehouse, schema, USER_KEYS)

    def build(self, ledger: DataFrame) -> None:
        """Rebuild the features from the ledger.

        A small ledger input fans out into many wide rows, which adaptive query execution cannot anticipate. The days
        across all series are therefore counted first to determine the number of buckets and tasks.
        """
        self._corrections.table.clear()
        flows = filter_to_history(ledger, self._timeline).select(*KEY, *TARGET_COLUMNS)
        spans = flows.groupBy(USER_ID).agg(
            *to_agg_columns(days=f"datediff(max({DATE}), min({DATE})) + 1")
        )
        (total_days,) = spans.selectExpr("coalesce(sum(days), 0)").first()
        num_buckets = max(
            get_shuffle_partitions(ledger.sparkSession),
            math.ceil(total_days / self._days_per_bucket),
        )
        series = build_account_series(
            flows.distinct().repartition(num_buckets, USER_ID),
            self._timeline,
            TARGET_COLUMNS,
        )
        self.features.replace(add_tracked_features(series), num_buckets)

    def apply(self, updates: DataFrame) -> DataFrame:
        """Upsert and return the new or changed feature rows, with `action` set to 'insert' or 'update'."""
        self._corrections.add(updates)
        with staged(
            self._corrections.table.read(only=updates.select(USER_ID).distinct()),
            "winners",
        ) as latest_updates:
            changed = changed_features(
                self.features.read(only=latest_updates),
                latest_updates,
                self.features.width(),
            )
            changes = materialize(changed, "changed_features")
        self.features.upsert(changes.drop("action"))
        return changes

    def compact(self) -> None:
        self._corrections.table.compact()
        self.features.compact()


class _CorrectionLog:
    """The flows from the latest update for each user and date in the history period."""

    _COLUMNS = {
        name: LEDGER_UPDATES.columns[name]
        for name in ("update_id", "received_at", *KEY, *TARGET_COLUMNS)
    }

    def __init__(self, warehouse: Warehouse, name: str, timeline: Timeline) -> None:
        self._timeline = timeline
        self.table = VersionedTable(
            warehouse,
            TableSchema(name, self._COLUMNS, LEDGER.key),
            USER_KEYS,
            winning_updates,
        )

    def add(self, updates: DataFrame) -> None:
        self.table.upsert(
            winning_updates(
                filter_to_history(updates, self._timeline).select(*self._COLUMNS)
            )
        )
