"""Readers for a fund's typed input tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidebook.schemas import (
    CALENDAR,
    FUND_YIELD,
    HOLIDAYS,
    INTERBANK_RATE,
    LEDGER,
    LEDGER_DELIVERIES,
    LEDGER_UPDATES,
    PROFILE,
    TableSchema,
)
from tidebook.sources.warehouse import Warehouse

# Schemas of the six tables written by the ingestion job, keyed by warehouse table name.
BASE_TABLES = {
    "balance": LEDGER,
    "profile": PROFILE,
    "fund_yield": FUND_YIELD,
    "interbank_rate": INTERBANK_RATE,
    "calendar": CALENDAR,
    "holidays": HOLIDAYS,
}


def get_parquet_path(folder: str, name: str) -> str:
    """Return the path of an input table in `folder`, which may be a single Parquet file or a directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


class FundTables:
    """Reads each table on demand with its declared schema, so a job requires only the tables it uses."""

    def __init__(self, read_table: Callable[[TableSchema], DataFrame]) -> None:
        self.open = read_table

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> FundTables:
        """Create a reader for the tables in `folder`, such as `user_ledger.parquet` and `user_profile.parquet`."""
        return cls(
            lambda table: spark.read.schema(table.ddl).parquet(
                get_parquet_path(folder, table.name)
            )
        )

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> FundTables:
        """Create a reader for the warehouse tables written by the ingestion job."""
        warehouse_names = {table.name: name for name, table in BASE_TABLES.items()}
        return cls(
            lambda table: warehouse.read(
                warehouse_names.get(table.name, table.name), table.ddl
            )
        )

    @property
    def ledger(self) -> DataFrame:
        return self.open(LEDGER)

    @property
    def updates(self) -> DataFrame:
        return self.open(LEDGER_UPDATES)

    @property
    def deliveries(self) -> DataFrame:
        return self.open(LEDGER_DELIVERIES)

    @property
    def profile(self) -> DataFrame:
        return self.open(PROFILE)

    @property
    def fund_yield(self) -> DataFrame:
        return self.open(FUND_YIELD)

    @property
    def interbank_rate(self) -> DataFrame:
        return self.open(INTERBANK_RATE)

    @property
    def holidays(self) -> DataFrame:
        return self.open(HOLIDAYS)
