"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidebook.schemas import AMOUNT_TYPE, LEDGER, RAW_LINES, TableSchema
from tidebook.session import create_local_dataframe

Record = dict[str, Any]

_ARROW_TYPES = {
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    AMOUNT_TYPE: pa.decimal128(20, 2),
}


def day(iso_date: str, offset_days: int = 0) -> date:
    return date.fromisoformat(iso_date) + timedelta(days=offset_days)


def make_ledger_row(
    user_id: int | None, on: date | str | None, **amounts: object
) -> Record:
    """Build a ledger row. Omitted amounts are treated as null."""
    values = {
        name: None if value is None else Decimal(str(value))
        for name, value in amounts.items()
    }
    return {
        "user_id": user_id,
        "report_date": day(on) if isinstance(on, str) else on,
        **values,
    }


def make_df(
    spark: SparkSession, rows: Sequence[Record], table: TableSchema = LEDGER
) -> DataFrame:
    return create_local_dataframe(spark, rows, table.ddl)


def make_raw_line_records(lines_by_file: Mapping[str, Sequence[str]]) -> list[Record]:
    """Build raw line records from each file's data lines, prepending a placeholder header to each file."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(["any header", *lines], start=1)
    ]


def make_raw_lines_df(
    spark: SparkSession, lines_by_file: Mapping[str, Sequence[str]]
) -> DataFrame:
    return make_df(spark, make_raw_line_records(lines_by_file), RAW_LINES)


def make_ledger_line(
    user_id: object = 1, on: object = 20140105, *amounts: object
) -> str:
    """Build a raw ledger CSV line, padding omitted amounts with empty fields."""
    return ",".join(map(str, [user_id, on, *amounts, *[""] * (16 - len(amounts))]))


def write_parquet(path: Path, rows: Sequence[Record], table: TableSchema) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def run_duckdb_query(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in `input_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_column(
    df: DataFrame, column: str, order_by: Sequence[str] = ("report_date",)
) -> list[Any]:
    return [row[column] for row in df.orderBy(*order_by).collect()]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Only floating-point values may differ, within the absolute `tolerance` or a relative tolerance of 1e-9.
    """
    actual_table, expected_table = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table), strict=True
    ):
        if actual_row != expected_row:
            value_pairs = {
                name: (actual_row[name], expected_row[name]) for name in actual_row
            }
            mismatches = {
                name: pair
                for name, pair in value_pairs.items()
                if not _is_close(*pair, tolerance)
            }
            assert (
                not mismatches
            ), f"{mismatches} in the row {list(actual_row.values())[:4]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, f"[{f.type.value_type}]" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> Iterable[Record]:
    sort_columns = [
        f.name
        for f in table.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right
