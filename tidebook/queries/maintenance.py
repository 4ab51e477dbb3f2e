"""Queries that write the ledger and incrementally refresh tables with late-arriving and corrected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.config import TIMELINE
from tidebook.operators.ledger import filter_to_history
from tidebook.operators.rollup import compute_monthly_control_totals
from tidebook.plans.maintenance import (
    FeatureStore,
    LedgerStore,
    TotalsStore,
    publish_ledger,
    republish_month,
)
from tidebook.schemas import CITY_KEYS, DATE, LEDGER, TARGET_COLUMNS
from tidebook.sources.tables import FundTables
from tidebook.sources.warehouse import Warehouse


def publish_ledger_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger partitioned by month, republish the latest month of history, and return its control totals."""
    ledger = FundTables.in_folder(spark, folder).ledger
    warehouse = Warehouse.scratch(spark, "published")
    published_df = publish_ledger(ledger, warehouse)
    last_date = (
        filter_to_history(ledger, TIMELINE).selectExpr(f"max({DATE})").first()[0]
    )
    if last_date is not None:
        published_df = republish_month(ledger, warehouse, last_date)
    totals_df = compute_monthly_control_totals(published_df)
    return totals_df.select(
        "month_start",
        "row_count",
        "user_count",
        "first_date",
        "last_date",
        *TARGET_COLUMNS,
    )


def ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger, upsert the updates, and return all rows with their source `update_id`, if any."""
    tables = FundTables.in_folder(spark, folder)
    store = LedgerStore(Warehouse.scratch(spark, "ledger"))
    store.build(tables.ledger)
    store.apply(tables.updates)
    return store.ledger.read().selectExpr(*LEDGER.columns, "update_id")


def city_rollup_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily totals per city, apply the updates, and return before and after values for the restated days."""
    tables = FundTables.in_folder(spark, folder)
    store = TotalsStore(Warehouse.scratch(spark, "totals"), CITY_KEYS)
    store.build(tables.ledger, tables.profile)
    restated_df = store.apply(tables.updates)
    metric_exprs = [
        expr
        for name in (*TARGET_COLUMNS, "users")
        for expr in (f"{name}_before", f"{name} AS {name}_after")
    ]
    return restated_df.selectExpr(*CITY_KEYS, DATE, *metric_exprs)


def user_feature_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write lag and rolling mean features per account, apply the updates, and return the refreshed rows."""
    tables = FundTables.in_folder(spark, folder)
    store = FeatureStore(Warehouse.scratch(spark, "account_features"))
    store.build(tables.ledger)
    return store.apply(tables.updates)
