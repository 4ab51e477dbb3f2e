"""Ingestion queries for the raw input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.plans.ingest import (
    RAW_INPUTS,
    AtomicFileStore,
    LoadResult,
    RawInputs,
    load_lines,
    run_ingest,
)
from tidebook.sources.raw_lines import read_line_table
from tidebook.sources.warehouse import Warehouse

DATABASE = "tidebook_fund"


def ingest_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw files into a database of six typed tables and return row, reject, date and user statistics per table."""
    return run_ingest(
        RawInputs.in_folder(spark, folder),
        Warehouse.scratch(spark, "fund"),
        database=DATABASE,
    )


def load_ledger_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw ledger files into a typed table with one row per user and day."""
    return _load(spark, folder, "balance").rows


def load_profile_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw profile files into a typed table with one row per user, preserving text fields verbatim."""
    return _load(spark, folder, "profile").rows


def load_yield_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw fund yield file into a typed table with one row per date."""
    return _load(spark, folder, "fund_yield").rows


def load_interbank_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw interbank rate file into a typed table with one row per date."""
    return _load(spark, folder, "interbank_rate").rows


def ledger_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined ledger lines with their rejection reasons so they can be fixed upstream."""
    return _load(spark, folder, "balance").rejected


def strict_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each ledger file atomically and return the load status per file."""
    lines = read_line_table(spark, folder, RAW_INPUTS["balance"])
    return AtomicFileStore(Warehouse.scratch(spark, "strict_load"), "balance").load(
        lines
    )


def _load(spark: SparkSession, folder: str, table_name: str) -> LoadResult:
    return load_lines(
        read_line_table(spark, folder, RAW_INPUTS[table_name]),
        Warehouse.scratch(spark, "load"),
        table_name,
    )
