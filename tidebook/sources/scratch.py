"""Materialize intermediate results in the shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tidebook.sources import files
from tidebook.sources.warehouse import Warehouse


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as Parquet to avoid recomputation and give the planner accurate sizes for join selection."""
    return Warehouse.scratch(rows.sparkSession, label).write("rows", rows)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` as Parquet and delete the files when the context exits."""
    with files.temporary_dir(rows.sparkSession, label) as staging_dir:
        yield Warehouse(rows.sparkSession, staging_dir).write("rows", rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Unlike `materialize`, this preserves partitioning and row order within partitions."""
    files.get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint `rows` and delete the checkpoint when the context exits."""
    checkpointed_df = checkpoint(rows)
    with files.removed_afterwards(
        rows.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    ):
        yield checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily cache `rows` until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def zip_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the columns of two DataFrames without a shuffle. Both must derive row by row from the same checkpoint.

    Rows are matched by partition and position in the JVM. PySpark's `RDD.zip` would serialize every row through Python.
    """
    spark = left.sparkSession
    zipped_rdd = left._jdf.javaRDD().zip(right._jdf.javaRDD()).rdd()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
        left._jdf.encoder(), right._jdf.encoder()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(zipped_rdd, encoder).toDF(), spark
    ).selectExpr("_1.*", "_2.*")
