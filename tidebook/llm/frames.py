"""DataFrame utilities shared by the corpus operators: checkpointing, skew-resistant joins and prefix sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm.arrays import offsets
from tidebook.session import create_local_dataframe
from tidebook.sources import files
from tidebook.sources.warehouse import Warehouse

# Broadcast threshold for tables with a few fixed-width columns (about 50 MB as a hash table).
MAX_BROADCAST_ROWS = 250_000
# Larger tables use a salted join, which spreads each key across up to this many tasks.
SALTS = 1024

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once and write them to the shared checkpoint directory, retained until the application ends."""
    return _write_checkpoint(Warehouse.scratch(rows.sparkSession, label), "rows", rows)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose checkpoints last only until the context exits."""
    with files.temporary_dir(spark, label) as temp_dir:
        warehouse = Warehouse(spark, temp_dir)
        step_ids = count()
        yield lambda rows: _write_checkpoint(warehouse, f"step_{next(step_ids)}", rows)


def _write_checkpoint(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Write a checkpoint and clean up its shuffle files, which are never reread and would accumulate on disk."""
    conf = warehouse.spark.conf
    previous_value = conf.get(_FREE_SHUFFLE_FILES)
    conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        return warehouse.write(name, rows)
    finally:
        conf.set(_FREE_SHUFFLE_FILES, previous_value)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless already configured, since a task's working arrays are many times larger."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "2m")


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each batch with one Arrow array per argument."""

    def wrapper(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return F.arrow_udf(wrapper, return_type)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, narrow table if it is small enough. Larger tables use a shuffle join."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def join_lookup(rows: DataFrame, table: DataFrame, on: str, spread: str) -> DataFrame:
    """Left-join a materialized, narrow lookup table with a unique join key `on`, handling key skew in `rows`.

    If the table is too large to broadcast, the join is salted with a hash of the `spread` column, which must vary
    within each key. Lookup rows are replicated only for the salts that actually occur with their key.
    """
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), on, "left")
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)))
    replicated = table.join(salted.select(on, "salt").distinct(), on)
    return salted.join(replicated, [on, "salt"], "left").drop("salt")


def add_prefix_sums(
    rows: DataFrame, order: Sequence[Column | str], weights: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each entry in `weights` with its exclusive prefix sum in the given order.

    Rows are range-partitioned, sorted and summed within each partition. Only the partition totals are collected.
    """

    def exclusive_cumsum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = 0
        for batch in batches:
            sums = running_total + offsets(batch.to_numpy())
            running_total = sums[-1]
            yield pa.array(sums[:-1].astype(np.int64))

    cumsum_udf = F.arrow_udf(exclusive_cumsum, "bigint").asNondeterministic()
    pid_col = unique_column_name(rows, "sorted_range")
    offsets_col = unique_column_name(rows, "range_bases")
    sorted_df = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(pid_col, F.spark_partition_id())
    )
    summed = materialize(
        sorted_df.withColumns(
            {name: cumsum_udf(weight) for name, weight in weights.items()}
        ),
        "ranges",
    )

    totals = sorted(
        summed.groupBy(pid_col).agg(F.array(*map(F.sum, weights.values()))).collect()
    )
    starts = accumulate(
        (np.array(total) for _, total in totals),
        initial=np.zeros(len(weights), dtype=np.int64),
    )
    offset_rows = [
        {pid_col: pid, offsets_col: start.tolist()}
        for (pid, _), start in zip(totals, starts, strict=False)
    ]
    offsets_df = create_local_dataframe(
        rows.sparkSession, offset_rows, f"{pid_col} int, {offsets_col} array<bigint>"
    )
    global_sums = {
        name: F.col(name) + F.col(offsets_col)[index]
        for index, name in enumerate(weights)
    }
    return (
        summed.join(F.broadcast(offsets_df), pid_col)
        .withColumns(global_sums)
        .drop(pid_col, offsets_col)
    )
