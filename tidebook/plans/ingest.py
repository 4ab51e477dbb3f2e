"""The ingestion job, and raw file loaders that reject bad data per line, per file or for the whole load."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidebook.config import TIMELINE, Timeline
from tidebook.functions.sql import to_agg_columns
from tidebook.operators.joins import split_by_key_bitmap, union_all
from tidebook.operators.parsing import (
    conflicting_keys,
    validate_files,
    malformed_lines,
    filter_to_accepted_files,
    parse_lines,
    rejected_lines,
    repeated_keys,
    settled_rows,
    select_valid_rows,
)
from tidebook.operators.quality import require_unique_key, summarize_table
from tidebook.schemas import HOLIDAYS, RAW_LINES, TableSchema
from tidebook.session import get_default_partitions, run_concurrently
from tidebook.sources import files
from tidebook.sources.calendars import build_date_spine
from tidebook.sources.raw_lines import read_line_table, read_text_lines
from tidebook.sources.scratch import materialize, staged
from tidebook.sources.tables import BASE_TABLES, FundTables, get_parquet_path
from tidebook.sources.versioned import VersionedTable
from tidebook.sources.warehouse import MissingInputError, Warehouse

logger = logging.getLogger(__name__)

# Warehouse table -> the raw input that it is loaded from.
RAW_INPUTS = {
    "balance": "ledger_csv",
    "profile": "profile_csv",
    "fund_yield": "yield_csv",
    "interbank_rate": "interbank_csv",
}
LOAD_REPORT = "load_report"


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""


@dataclass(frozen=True)
class LoadResult:
    """A loaded table and its quarantined lines, both read back from storage."""

    rows: DataFrame
    rejected: DataFrame
    row_count: int


@dataclass(frozen=True)
class RawInputs:
    """The raw lines for each table in `RAW_INPUTS`, and the parsed holidays."""

    lines: Mapping[str, DataFrame]
    holidays: DataFrame

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, holidays: DataFrame | None = None
    ) -> RawInputs:
        """Read each input from a Parquet table `<name>.parquet` or from CSV files in a subfolder `<name>`.

        Raises `MissingInputError` listing all missing inputs. If `holidays` is given, it is not read from the folder.
        """
        required = [
            *RAW_INPUTS.values(),
            *([HOLIDAYS.name] if holidays is None else []),
        ]
        csv_paths = {
            name: f"{folder}/{name}"
            for name in required
            if not files.exists(spark, get_parquet_path(folder, name))
        }
        missing = [
            name
            for name, path in csv_paths.items()
            if not files.list_names(spark, path)
        ]
        if missing:
            raise MissingInputError(f"missing input in {folder}: {', '.join(missing)}")

        def read_lines(name: str) -> DataFrame:
            return (
                read_text_lines(spark, csv_paths[name])
                if name in csv_paths
                else read_line_table(spark, folder, name)
            )

        if HOLIDAYS.name in csv_paths:
            holidays = read_csv(spark, csv_paths[HOLIDAYS.name], HOLIDAYS)
        elif holidays is None:
            holidays = FundTables.in_folder(spark, folder).holidays
        return cls(
            run_concurrently(
                spark,
                {name: partial(read_lines, raw) for name, raw in RAW_INPUTS.items()},
            ),
            holidays,
        )


class AtomicFileStore:
    """A table that loads each raw file atomically and tracks the latest validation result for every file.

    A redelivered file replaces its previous version, so the table always matches the row counts in the validation
    results. The results are written last and act as the commit that makes a delivery's rows visible.
    """

    _COUNTS = (
        "last_line",
        "data_lines",
        "malformed_lines",
        "repeated_keys",
        "loaded_rows",
    )

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._table = BASE_TABLES[name]
        self._deliveries = Warehouse(
            warehouse.spark, warehouse.path(f"{name}_deliveries")
        )
        columns = {"file_name": "string", "delivery": "string", "accepted": "boolean"}
        columns |= dict.fromkeys(self._COUNTS, "bigint")
        self.verdicts = VersionedTable(
            warehouse, TableSchema(f"{name}_verdicts", columns, key=("file_name",))
        )

    def load(self, lines: DataFrame) -> DataFrame:
        """Load the files in `lines` that pass validation, and return the result for each file in this delivery."""
        delivery_id = uuid.uuid4().hex
        delivery_expr = f"'{delivery_id}' AS delivery"
        with staged(
            parse_lines(_ensure_min_partitions(lines), self._table), "parsed_lines"
        ) as parsed:
            validation_results = materialize(
                validate_files(parsed, self._table), "verdicts"
            )
            accepted = filter_to_accepted_files(
                select_valid_rows(parsed, self._table), validation_results
            )
            self._deliveries.write(delivery_id, accepted.selectExpr("*", delivery_expr))
        self.verdicts.upsert(validation_results.selectExpr("*", delivery_expr))
        return validation_results.drop("last_line")

    def rows(self) -> DataFrame:
        """Return the parsed rows of all accepted files, with their file name and line number."""
        stored = self._deliveries.read_all(
            f"file_name string, line_no bigint, {self._table.ddl}, delivery string"
        )
        return filter_to_accepted_files(
            stored, self.verdicts.read(), ["file_name", "delivery"]
        ).drop("delivery")


def load_lines(lines: DataFrame, warehouse: Warehouse, name: str) -> LoadResult:
    """Overwrite a base table with the valid rows in `lines`, and `<name>_quarantine` with the rejected lines.

    Lines with the same key and values are deduplicated. If their values conflict, there is no way to tell which is
    correct, so all of them are rejected. Each line is parsed once. Only lines that may have a duplicate key are
    shuffled and compared by their parsed values; the rest are written without a shuffle.
    """
    table = BASE_TABLES[name]
    with (
        staged(
            parse_lines(_ensure_min_partitions(lines), table), "parsed_lines"
        ) as parsed,
        staged(repeated_keys(parsed, table), "repeated_keys") as duplicate_keys,
    ):
        possible_duplicates, unique = split_by_key_bitmap(parsed, duplicate_keys)
        rows = (
            select_valid_rows(unique, table)
            .select(*table.columns)
            .unionByName(settled_rows(possible_duplicates, table))
        )
        stored = warehouse.write(name, rows)
        deduplicated, _ = split_by_key_bitmap(stored, duplicate_keys)
        with staged(
            conflicting_keys(possible_duplicates, deduplicated, table),
            "conflicting_keys",
        ) as conflicts:
            quarantine = warehouse.write(
                f"{name}_quarantine", rejected_lines(lines, parsed, conflicts, table)
            )
    result = LoadResult(stored, quarantine, stored.count())
    logger.info("loaded %d rows into %s", result.row_count, name)
    return result


def read_csv(spark: SparkSession, path: str, table: TableSchema) -> DataFrame:
    """Parse a CSV file or folder. Validates eagerly and raises on any malformed line or duplicate key."""
    parsed = read_text_lines(spark, path, partial(parse_lines, table=table))
    first_error = malformed_lines(parsed).orderBy("file_name", "line_no").first()
    if first_error is not None:
        raise MalformedLineError(
            f"{first_error.file_name} line {first_error.line_no}: bad {first_error.reason}"
        )
    rows = select_valid_rows(parsed, table).select(*table.columns)
    require_unique_key({table.name: rows}, table.key)
    return rows


def load_folder(folder: str, warehouse: Warehouse, name: str) -> DataFrame:
    """Overwrite a base table from a folder of CSV files. If any line is invalid, the table is left unchanged."""
    return warehouse.write(name, read_csv(warehouse.spark, folder, BASE_TABLES[name]))


def run_ingest(
    inputs: RawInputs,
    warehouse: Warehouse,
    timeline: Timeline = TIMELINE,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the six base tables and the quarantine tables, and return a report computed from the written data.

    If `database` is given, the base tables are also registered in that catalog database.
    """

    def write_holidays() -> DataFrame:
        require_unique_key({HOLIDAYS.name: inputs.holidays}, HOLIDAYS.key)
        return warehouse.write("holidays", inputs.holidays)

    spark = warehouse.spark
    calendar = build_date_spine(spark, timeline.history_start, timeline.forecast_end)
    jobs = {
        name: partial(load_lines, inputs.lines[name], warehouse, name)
        for name in RAW_INPUTS
    }
    jobs |= {
        "calendar": partial(warehouse.write, "calendar", calendar),
        "holidays": write_holidays,
    }
    results = run_concurrently(spark, jobs)
    if database is not None:
        warehouse.register(database, BASE_TABLES)

    report = warehouse.write(
        LOAD_REPORT,
        _build_load_report(warehouse, {name: results[name] for name in RAW_INPUTS}),
    )
    for row in report.collect():
        logger.info("load report: %s", row.asDict())
    return report


def _ensure_min_partitions(lines: DataFrame) -> DataFrame:
    """Repartition an input that has too few partitions, since parsing a line costs far more than shuffling it."""
    num_partitions = get_default_partitions(lines.sparkSession)
    return (
        lines.repartition(num_partitions, *RAW_LINES.key)
        if 2 * lines.rdd.getNumPartitions() < num_partitions
        else lines
    )


def _build_load_report(
    warehouse: Warehouse, results: Mapping[str, LoadResult]
) -> DataFrame:
    summaries = union_all(
        summarize_table(
            name, warehouse.read(name, table.ddl), table, key_is_unique=True
        )
        for name, table in BASE_TABLES.items()
    )
    rejected = union_all(
        result.rejected.selectExpr(f"'{name}' AS table_name")
        for name, result in results.items()
    )
    rejected_counts = rejected.groupBy("table_name").agg(
        *to_agg_columns(lines="count(*)")
    )
    return summaries.join(rejected_counts, "table_name", "left").selectExpr(
        "table_name",
        "row_count",
        "coalesce(lines, 0) AS rejected_lines",
        "first_date",
        "last_date",
        "user_count",
    )
