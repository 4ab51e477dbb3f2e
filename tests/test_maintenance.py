"""Tests that stored tables match a full rebuild when updates are batched, reordered, replayed or interrupted."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, day, run_duckdb_query
from tidebook.config import TIMELINE
from tidebook.operators.ledger import filter_to_history
from tidebook.operators.rollup import aggregate_by_segment
from tidebook.operators.series import build_account_series
from tidebook.operators.updates import add_tracked_features
from tidebook.plans.maintenance import (
    FeatureStore,
    LedgerStore,
    TotalsStore,
    publish_ledger,
    republish_month,
)
from tidebook.queries.maintenance_sql import LEDGER_UPSERT
from tidebook.schemas import CITY_KEYS, TARGET_COLUMNS
from tidebook.sources.tables import FundTables


@pytest.fixture(scope="module")
def tables(spark, odd_folder):
    return FundTables.in_folder(spark, odd_folder)


@pytest.fixture(scope="module")
def merged(spark, odd_folder):
    return spark.createDataFrame(run_duckdb_query(odd_folder, LEDGER_UPSERT))


@pytest.fixture
def deliver(tables, monkeypatch):
    """Return a function that applies the updates in two out-of-order batches, compacting in between.

    The first batch holds the latest updates; it is interrupted before its final write and then retried.
    The second includes superseded and replayed updates.
    """

    def raise_interrupted(*_):
        raise InterruptedError

    def apply_in_batches(store, last_table):
        first_batch_df = tables.updates.filter("update_id NOT IN (2, 3, 8)")
        second_batch_df = tables.updates.filter("update_id % 3 != 1")
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(last_table, "upsert", raise_interrupted)
            store.apply(first_batch_df)
        store.apply(first_batch_df)
        store.compact()
        return store.apply(second_batch_df)

    return apply_in_batches


def test_ledger_store_matches_full_rebuild(tables, merged, warehouse, deliver):
    store = LedgerStore(warehouse)
    store.build(tables.ledger)
    deliver(store, store.ledger)
    assert_same_rows(store.ledger.read().select(merged.columns), merged)
    assert sorted(row.update_id for row in store.quarantine.read().collect()) == [
        9,
        10,
        11,
        12,
    ]


def test_upsert_across_all_months_writes_only_updated_rows(tables, warehouse):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(warehouse.root).rglob("*.parquet")
        )

    store = LedgerStore(warehouse)
    store.build(tables.ledger)
    count_before = count_rows_on_disk()
    updates_df = tables.ledger.filter("user_id = 1 AND day(report_date) < 3").distinct()
    store.apply(
        updates_df.selectExpr(
            "xxhash64(report_date) AS update_id",
            "timestamp(report_date) AS received_at",
            "*",
        )
    )
    assert updates_df.selectExpr("trunc(report_date, 'month')").distinct().count() == 15
    assert count_rows_on_disk() - count_before == updates_df.count() < count_before / 30


def test_totals_store_matches_full_rebuild(tables, merged, warehouse, deliver):
    store = TotalsStore(warehouse, CITY_KEYS)
    store.build(tables.ledger, tables.profile)
    deliver(store, store.totals)
    rebuilt_df = aggregate_by_segment(
        filter_to_history(merged, TIMELINE),
        tables.profile,
        CITY_KEYS,
        [*TARGET_COLUMNS, "active_users"],
    )
    assert_same_rows(
        store.totals.read().selectExpr(
            "city", "report_date", *TARGET_COLUMNS, "users AS active_users"
        ),
        rebuilt_df,
    )


def test_feature_store_matches_full_rebuild(tables, merged, warehouse, deliver):
    store = FeatureStore(warehouse)
    store.build(tables.ledger)
    last_changes_df = deliver(store, store.features)
    assert [row[:3] for row in last_changes_df.collect()] == [
        (99, day("2014-02-02"), "insert")
    ]
    assert_same_rows(
        store.features.read(),
        add_tracked_features(build_account_series(merged, TIMELINE, TARGET_COLUMNS)),
        tolerance=0,
    )


def test_republish_month_leaves_other_partitions_unchanged(tables, warehouse):
    def list_files_outside_march():
        return {
            path
            for path in Path(warehouse.root).rglob("*.parquet")
            if "month=2014-03-01" not in path.parts
        }

    publish_ledger(tables.ledger, warehouse)
    files_before = list_files_outside_march()
    stored_df = republish_month(
        tables.ledger.filter("user_id = 1"), warehouse, day("2014-03-17")
    )
    expected_df = tables.ledger.distinct().filter(
        "user_id = 1 OR trunc(report_date, 'month') != '2014-03-01'"
    )
    assert_same_rows(stored_df.drop("month"), expected_df)
    assert list_files_outside_march() == files_before


def test_feature_bucket_count_is_derived_from_total_account_days(
    tables, merged, warehouse, deliver
):
    account_days = build_account_series(tables.ledger, TIMELINE, TARGET_COLUMNS).count()
    store = FeatureStore(warehouse, days_per_bucket=account_days // 11 + 1)
    store.build(tables.ledger)
    assert store.features.width() == 11
    deliver(store, store.features)
    assert store.features.width() == 11
    assert_same_rows(
        store.features.read(),
        add_tracked_features(build_account_series(merged, TIMELINE, TARGET_COLUMNS)),
        tolerance=0,
    )
