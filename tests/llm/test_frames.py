"""Test the shared DataFrame and Arrow batch utilities."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidebook.llm.arrays import rebatch_by_key
from tidebook.llm.frames import join_lookup, add_prefix_sums


@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 5))
def test_rebatch_preserves_rows_and_keeps_each_key_in_one_batch(keys, batch_size):
    keys = sorted(keys)
    batches = [
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert [key for batch in rebatched for key in batch] == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
    assert all(rebatched)


def test_lookup_join_distributes_skewed_key_across_partitions(spark, no_broadcasts):
    skewed_df = spark.range(6000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(3000).selectExpr("id AS key", "id + 1 AS value")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = (
            join_lookup(skewed_df, lookup_df, "key", spread="id")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(row.id for row in actual) == list(range(6000))
    assert all(row.value == (row.key + 1 if row.key < 3000 else None) for row in actual)
    assert len({row.task for row in actual if row.key == 0}) == 8


def test_prefix_sums_accumulate_across_partitions_and_batches(spark):
    df = spark.range(100_000).selectExpr("id", "id % 7 AS weight")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = add_prefix_sums(
            df, [F.desc("id")], {"before": F.col("weight")}
        ).toArrow()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sorted_result = result.sort_by([("id", "descending")])
    assert (
        sorted_result["before"].to_pylist()
        == list(accumulate(sorted_result["weight"].to_pylist(), initial=0))[:-1]
    )
