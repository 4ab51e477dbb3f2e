"""Read raw CSV input as (file_name, line_no, line_text) rows, the input schema for all loaders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.sql import to_agg_columns, over
from tidebook.schemas import RAW_LINES
from tidebook.sources import files
from tidebook.sources.scratch import materialize
from tidebook.sources.tables import get_parquet_path

# About 100 MB of file names, covering 64 TB of text in 128 MB blocks. Larger inputs use a shuffle join by block.
_MAX_BROADCAST_BLOCKS = 500_000


class HiddenFileError(ValueError):
    """Raised when a directory contains CSV files that Spark would skip because their names start with `_` or `.`."""


def read_line_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw lines from the Parquet table `name` in `folder`."""
    return spark.read.schema(RAW_LINES.ddl).parquet(get_parquet_path(folder, name))


def read_text_lines(
    spark: SparkSession,
    path: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read a text file or directory, numbering lines from 1 in each file. Only LF and CRLF end a line.

    Large files are still read in parallel blocks: lines are numbered within each block, and only one row per block is
    shuffled to compute its line offset. The lines are materialized once so that both passes see the same blocks.
    `transform` runs before materialization and can parse `line_text` into other columns. It must map rows one to one.
    """
    hidden_files = files.glob_non_empty_files(
        spark, f"{path}/[_.]*.[cC][sS][vV]{{,.gz,.bz2,.zst}}"
    )
    if hidden_files:
        raise HiddenFileError(
            f"rename or move these files in {path}, which would not be read: {', '.join(hidden_files)}"
        )
    raw_df = spark.read.text(str(path), lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS position",
        r"IF(endswith(value, '\r'), string(substring(binary(value), 1, octet_length(value) - 1)), value) AS line_text",
    )
    lines_df = materialize(transform(raw_df), "landed_lines")
    blocks_df = lines_df.groupBy("file_name", "block_start").agg(
        *to_agg_columns(lines="count(*)", last="max(position)")
    )
    offset_expr = f"sum(lines) {over(['file_name'], order='block_start')} - last"
    offsets_df = materialize(
        blocks_df.selectExpr("file_name", "block_start", f"{offset_expr} AS shift"),
        "block_shifts",
    )
    can_broadcast = offsets_df.count() <= _MAX_BROADCAST_BLOCKS
    joined_df = lines_df.join(
        F.broadcast(offsets_df) if can_broadcast else offsets_df,
        ["file_name", "block_start"],
    )
    data_columns = "* EXCEPT (file_name, block_start, position, shift)"
    return joined_df.selectExpr(
        "file_name", "position + shift AS line_no", data_columns
    )
