"""Data quality checks for the input tables and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.config import TIMELINE
from tidebook.operators import quality
from tidebook.operators.joins import union_all
from tidebook.operators.ledger import filter_to_history
from tidebook.operators.training import build_training_table_from_inputs
from tidebook.queries.common import training_rows
from tidebook.schemas import CITY_KEYS, FUND_KEYS, CALENDAR, LEDGER, LEDGER_UPDATES
from tidebook.sources.calendars import build_date_spine
from tidebook.sources.tables import BASE_TABLES, FundTables


def warehouse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row count, distinct key count, date range and user count of each input table and the calendar."""
    tables = FundTables.in_folder(spark, folder)
    calendar = build_date_spine(spark, TIMELINE.history_start, TIMELINE.forecast_end)
    return union_all(
        quality.summarize_table(
            table.name, calendar if table is CALENDAR else tables.open(table), table
        )
        for table in BASE_TABLES.values()
    )


def ledger_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and null keys in the ledger and its update feed."""
    tables = FundTables.in_folder(spark, folder)
    return union_all(
        quality.find_key_violations(tables.open(table), LEDGER).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in (LEDGER, LEDGER_UPDATES)
    )


def ledger_identity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find ledger rows whose totals do not reconcile with their components."""
    return quality.find_identity_violations(FundTables.in_folder(spark, folder).ledger)


def balance_continuity_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows whose opening balance differs from the prior closing balance, a sign of missing or altered rows."""
    return quality.find_continuity_breaks(
        filter_to_history(FundTables.in_folder(spark, folder).ledger, TIMELINE)
    )


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the users and amounts that can be attributed to a city, and the profiles with no ledger rows."""
    tables = FundTables.in_folder(spark, folder)
    return quality.compute_profile_coverage(tables.ledger, tables.profile)


def user_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each account's date range and gaps, to show whether its series has enough history."""
    return quality.compute_date_coverage(
        filter_to_history(FundTables.in_folder(spark, folder).ledger, TIMELINE)
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row counts and amounts that arrived after each day's close and so were missing from its forecast."""
    return quality.summarize_late_arrivals(
        FundTables.in_folder(spark, folder).deliveries, TIMELINE
    )


def training_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the shape and per-column null counts of the city-level training table."""
    return quality.audit_nulls(training_rows(spark, folder, CITY_KEYS))


def training_table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five earliest rows of the fund-level training table, for checking lag alignment manually."""
    earliest_rows = build_training_table_from_inputs(
        FundTables.in_folder(spark, folder),
        FUND_KEYS,
        TIMELINE.opening(quality.PREVIEW_ROWS),
    )
    return quality.preview(earliest_rows)
