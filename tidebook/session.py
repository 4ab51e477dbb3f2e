"""Helpers for building a SparkSession, running independent jobs concurrently and creating small local DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")

_MIN_PARTITIONS = 8

# Spark configuration for the CLI. Library results do not depend on these settings.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Generated code for wide projections can exceed the JVM's JIT method size limit; Spark then splits it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single-session application needs no isolated class loader, and disabling it lets jobs reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Long-running streams retrain repeatedly and would otherwise accumulate checkpoints from every fit.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "tidebook") -> SparkSession:
    """Get or create the CLI's SparkSession. Master, memory and shuffle partitions come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


def get_default_partitions(spark: SparkSession) -> int:
    """Return a partition count of one per core, with a minimum for clusters that are still scaling up."""
    return max(spark.sparkContext.defaultParallelism, _MIN_PARTITIONS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, readable without a Python worker. Missing fields are null."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
