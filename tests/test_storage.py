"""Tests for warehouses, versioned tables and scratch storage, including write failures."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from tidebook.schemas import TableSchema
from tidebook.session import create_local_dataframe, run_concurrently
from tidebook.sources import files
from tidebook.sources.scratch import staged
from tidebook.sources.warehouse import MissingInputError, Warehouse

TABLE = TableSchema(
    "numbers", {"bucket": "int", "id": "int", "value": "string"}, key=("bucket", "id")
)


def numbers(spark, *rows):
    return create_local_dataframe(
        spark, [dict(zip(TABLE.columns, row, strict=True)) for row in rows], TABLE.ddl
    )


def make_failing_df(spark):
    failing_expr = "IF(id < 3, 'partial', raise_error('lost')) AS value"
    return spark.range(4, numPartitions=4).selectExpr(
        "1 AS bucket", "int(id) AS id", failing_expr
    )


def test_partially_written_table_cannot_be_read(spark, warehouse):
    with pytest.raises(Exception, match="lost"):
        warehouse.write("numbers", make_failing_df(spark))
    with pytest.raises(MissingInputError, match="numbers"):
        warehouse.read("numbers")


def test_register_refreshes_external_tables_and_rejects_managed_tables(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "with a space"))
    for rows in ([(1, 1, "old")], [(1, 1, "new"), (2, 2, "new")]):
        warehouse.write("numbers", numbers(spark, *rows))
        warehouse.register("storage_test", ["numbers"])
        assert sorted(spark.table("storage_test.numbers").collect()) == rows
    spark.range(1).write.saveAsTable("storage_test.precious")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.register("storage_test", ["precious"])


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with staged(spark.range(3).coalesce(1), "example") as staged_df:
        (path,) = staged_df.inputFiles()
        assert files.get_checkpoint_dir(spark).removeprefix("file:") in path
        assert staged_df.count() == 3
    assert not files.exists(spark, path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_checkpoint_dir(cluster_session)


def test_run_concurrently_propagates_job_failure(spark):
    assert run_concurrently(
        spark, {"a": spark.range(2).count, "b": spark.range(3).count}
    ) == {"a": 2, "b": 3}
    with pytest.raises(Exception, match="lost"):
        run_concurrently(
            spark, {"a": spark.range(2).count, "b": make_failing_df(spark).collect}
        )
