"""A directory of named Parquet tables used to pass data between jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tidebook.session import run_concurrently
from tidebook.sources import files

_SUCCESS_MARKER = "_SUCCESS"
_BUCKETS = "_buckets"


class MissingInputError(FileNotFoundError):
    """Raised when a job input is missing or only partially written."""


class Warehouse:
    """Parquet tables under a root directory. A table exists only once its write has committed."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory for the lifetime of the application."""
        return cls(spark, files.create_scratch_dir(spark, label))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.path(name)}/{_SUCCESS_MARKER}")

    def names(self) -> list[str]:
        """Return the names of all committed tables in alphabetical order."""
        return [
            name for name in files.list_names(self.spark, self.root) if self.has(name)
        ]

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a committed table. Pass `schema` to skip schema inference from the Parquet footers."""
        if not self.has(name):
            raise MissingInputError(
                f"table {name} is missing or half-written in {self.root}"
            )
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def read_all(self, ddl: str) -> DataFrame:
        """Read all committed tables into one DataFrame, empty if there are none. They must share a schema."""
        return self.spark.read.schema(ddl).parquet(*map(self.path, self.names()))

    def writer(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrameWriter:
        """Return a writer that overwrites the whole table and writes a success marker, regardless of session config."""
        writer = (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*partition_by)
        )
        return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df` and return a DataFrame backed by the written files."""
        self.writer(df, partition_by).parquet(self.path(name))
        return self.read(name, df.schema)

    def write_bucketed(
        self, name: str, df: DataFrame, bucket_by: Sequence[str], num_buckets: int
    ) -> None:
        """Overwrite the table with `df`, hashed on the `bucket_by` columns into `num_buckets` buckets.

        Each task writes one file per bucket it has rows for, so `df` should already be partitioned on `bucket_by`.
        """
        writer = self.writer(df).bucketBy(num_buckets, *bucket_by).sortBy(*bucket_by)
        with self._passing_entry() as temp_table:
            writer.saveAsTable(
                temp_table,
                "parquet",
                path=files.qualify_path(self.spark, self.path(name)),
            )
        files.write_text(self.spark, f"{self.path(name)}/{_BUCKETS}", str(num_buckets))

    def buckets(self, name: str) -> int:
        """Return the table's bucket count, or 0 if it is not bucketed."""
        return int(files.read_text(self.spark, f"{self.path(name)}/{_BUCKETS}") or 0)

    def read_bucketed(self, name: str, ddl: str, bucket_by: Sequence[str]) -> DataFrame:
        """Read a table written by `write_bucketed`, preserving bucketing so joins on `bucket_by` do not shuffle it."""
        num_buckets = self.buckets(name)
        if not num_buckets:
            return self.read(name, ddl)
        storage_clause = f"USING parquet CLUSTERED BY ({', '.join(bucket_by)}) INTO {num_buckets} BUCKETS"
        with self._passing_entry() as temp_table:
            location = files.qualify_path(self.spark, self.path(name))
            self.spark.sql(
                f"CREATE TABLE {temp_table} ({ddl}) {storage_clause} LOCATION r'{location}'"
            )
            return self.spark.table(temp_table)

    @contextmanager
    def _passing_entry(self) -> Iterator[str]:
        """Yield a unique catalog table name and drop the table on exit.

        Spark only tracks bucketing through the catalog. The table is external, so dropping it keeps the data files.
        """
        temp_table = f"tidebook_{uuid.uuid4().hex}"
        try:
            yield temp_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple tables concurrently using `write`."""
        return run_concurrently(
            self.spark,
            {name: partial(self.write, name, df) for name, df in tables.items()},
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite only the partitions present in `df` and return the full table."""
        self.writer(df, partition_by).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path(name))
        # Dynamic partition overwrite does not create a success marker, and this may be the table's first write.
        files.write_text(self.spark, f"{self.path(name)}/{_SUCCESS_MARKER}", "")
        return self.read(name, df.schema)

    def register(self, database: str, names: Iterable[str]) -> None:
        """Register the tables in the catalog as `database.name`, replacing existing entries.

        The tables are external, so dropping an entry never deletes data.
        """
        catalog = self.spark.catalog
        root = files.qualify_path(self.spark, self.root)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION r'{root}/_database'"
        )
        for name in names:
            table = f"`{database}`.`{name}`"
            if catalog.tableExists(table):
                if catalog.getTable(table).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{table} already exists and is not an external table"
                    )
                self.spark.sql(f"DROP TABLE {table}")
            catalog.createTable(table, path=f"{root}/{name}", source="parquet")
