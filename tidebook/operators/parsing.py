"""Parsing of raw CSV lines into typed rows, with validation and quarantine of lines that cannot be loaded.

`parse_lines` is the only step that parses text. Loaders persist its output, and all other steps read from that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidebook.functions.fields import first_validation_error, parse_fields
from tidebook.functions.sql import to_agg_columns, to_select_exprs, struct_of
from tidebook.operators.joins import filter_by_keys
from tidebook.schemas import RAW_LINES, TableSchema

IS_DATA = "line_no != 1"
WELL_FORMED = "reason IS NULL"
MALFORMED = "reason IS NOT NULL"
QUARANTINE_COLUMNS = ("file_name", "line_no", "reason", "line_text")

# Files are joined in chunks of this many lines, so that a very large file is spread across many tasks.
_STRETCH_LINES = 1 << 20
# Likewise, join keys are salted to spread the lines of a skewed key across up to this many tasks.
_SALTS = 1024


def parse_lines(lines: DataFrame, table: TableSchema) -> DataFrame:
    """Parse each line into the table's columns by position, recording its first validation error as `reason`.

    Malformed lines get null values and are the only lines that retain their raw text.
    """
    validated = lines.selectExpr(
        "*", f"{first_validation_error('line_text', table)} AS reason"
    )
    with_valid_text = validated.selectExpr(
        "*", f"IF({WELL_FORMED}, line_text, NULL) AS sound_text"
    )
    output_exprs = {
        "line_text": f"IF({MALFORMED}, line_text, NULL)",
        **parse_fields("sound_text", table),
    }
    return with_valid_text.selectExpr(
        "* EXCEPT (line_text, sound_text)", *to_select_exprs(output_exprs)
    )


def select_valid_rows(parsed: DataFrame, table: TableSchema) -> DataFrame:
    """Return the file name, line number and table columns of each well-formed data line."""
    return parsed.filter(f"{IS_DATA} AND {WELL_FORMED}").select(
        *RAW_LINES.key, *table.columns
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the data lines excluded by `select_valid_rows`, with the rejection reason."""
    return parsed.filter(f"{IS_DATA} AND {MALFORMED}").select(*QUARANTINE_COLUMNS)


def repeated_keys(parsed: DataFrame, table: TableSchema) -> DataFrame:
    """Return the keys that appear on more than one well-formed line. Only the keys are read and shuffled."""
    return (
        select_valid_rows(parsed, table)
        .groupBy(*table.key)
        .count()
        .filter("count > 1")
        .drop("count")
    )


def settled_rows(parsed: DataFrame, table: TableSchema) -> DataFrame:
    """Deduplicate well-formed lines by key, dropping keys whose parsed values conflict.

    Only the minimum and maximum version of each key are kept, before and after the shuffle, so the cost per key is
    independent of its line count.
    """
    versions = select_valid_rows(parsed, table).selectExpr(
        *table.key, f"{struct_of(table.value_columns)} AS version"
    )
    bounds = versions.groupBy(*table.key).agg(
        *to_agg_columns(lines="count(*)", low="min(version)", high="max(version)")
    )
    return (
        bounds.filter("lines = 1 OR low = high")
        .select(*table.key, "low.*")
        .select(*table.columns)
    )


def conflicting_keys(
    parsed: DataFrame, settled: DataFrame, table: TableSchema
) -> DataFrame:
    """Return the keys of well-formed lines missing from the persisted `settled` rows, one row per key and salt."""
    return (
        _select_salted_keys(parsed, table)
        .drop(*RAW_LINES.key)
        .distinct()
        .join(settled, list(table.key), "left_anti")
    )


def rejected_lines(
    lines: DataFrame, parsed: DataFrame, conflicts: DataFrame, table: TableSchema
) -> DataFrame:
    """Return the malformed lines, plus the raw lines that match the persisted output of `conflicting_keys`."""
    conflict_line_ids = filter_by_keys(
        _select_salted_keys(parsed, table), conflicts
    ).select(*RAW_LINES.key)
    return malformed_lines(parsed).unionByName(
        filter_by_keys(lines, conflict_line_ids).selectExpr(
            "*", "'key_conflict' AS reason"
        )
    )


def validate_files(parsed: DataFrame, table: TableSchema) -> DataFrame:
    """Validate each file independently, accepting it if it has no malformed lines and no duplicate keys."""
    key_expr = f"IF({IS_DATA} AND {WELL_FORMED}, {struct_of(table.key)}, NULL) AS key"
    key_aggs = to_agg_columns(lines=f"count_if({IS_DATA})", last_line="max(line_no)")
    per_key = (
        parsed.selectExpr(*RAW_LINES.key, key_expr)
        .groupBy("file_name", "key")
        .agg(*key_aggs)
    )
    file_aggs = to_agg_columns(
        last_line="max(last_line)",
        data_lines="sum(lines)",
        malformed_lines="sum(IF(key IS NULL, lines, 0))",
        repeated_keys="count_if(key IS NOT NULL AND lines > 1)",
    )
    validation_results = per_key.groupBy("file_name").agg(*file_aggs)
    validation_results = validation_results.selectExpr(
        "*", "malformed_lines = 0 AND repeated_keys = 0 AS accepted"
    )
    return validation_results.selectExpr(
        "*", "IF(accepted, data_lines, 0) AS loaded_rows"
    )


def filter_to_accepted_files(
    rows: DataFrame, validation_results: DataFrame, on: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Return the rows from files that passed validation. `rows` must include `line_no`."""
    chunk_expr = f"explode(sequence(0, last_line div {_STRETCH_LINES})) AS stretch"
    accepted_chunks = validation_results.filter("accepted").selectExpr(*on, chunk_expr)
    chunked_rows = rows.selectExpr("*", f"line_no div {_STRETCH_LINES} AS stretch")
    return chunked_rows.join(accepted_chunks, [*on, "stretch"], "left_semi").select(
        *rows.columns
    )


def _select_salted_keys(parsed: DataFrame, table: TableSchema) -> DataFrame:
    salt_expr = (
        f"pmod(xxhash64(file_name, line_no div {_STRETCH_LINES}), {_SALTS}) AS salt"
    )
    return select_valid_rows(parsed, table).selectExpr(
        *RAW_LINES.key, *table.key, salt_expr
    )
