"""Streaming jobs produce the same tables regardless of micro-batch boundaries or batch replay after a failure."""

from __future__ import annotations

import random
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_fund
from tests.support import (
    assert_same_rows,
    day,
    run_duckdb_query,
    make_raw_line_records,
    write_parquet,
)
from tidebook.plans.maintenance import LedgerStore
from tidebook.queries import maintenance_sql, streams_sql
from tidebook.schemas import LEDGER, LEDGER_UPDATES, RAW_LINES
from tidebook.sources.tables import FundTables
from tidebook.streaming import ledger
from tidebook.streaming.runner import read_stream


@pytest.fixture(scope="module")
def tables(spark, odd_folder):
    return FundTables.in_folder(spark, odd_folder)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that writes rows to a new file in the source directory and returns a stream over it."""
    source_dir = tmp_path / "inbox"

    def add_file(rows, table=LEDGER):
        write_parquet(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet", rows, table
        )
        return read_stream(spark, str(source_dir), table, files_per_batch=1)

    return add_file


def fail_before_commit(job):
    """Run the job and fail it after the next micro-batch is written but before it is committed."""

    def write_and_fail(batch_df, batch_id):
        job.store_batch(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        replace(job, store_batch=write_and_fail).catch_up()


def run_in_three_batches(arrive, rows, table, make_job):
    shuffled = random.Random(3).sample(rows, len(rows))
    make_job(arrive(shuffled[0::3], table)).catch_up()
    fail_before_commit(make_job(arrive(shuffled[1::3], table)))
    stream = arrive(shuffled[2::3], table)
    make_job(stream).catch_up()
    return stream


def test_staging_matches_batch_query_after_replay(arrive, warehouse, odd_folder):
    lines = make_raw_line_records(
        odd_fund.build_raw_files(odd_fund.build_typed_tables())["ledger_csv"]
    )
    run_in_three_batches(
        arrive, lines, RAW_LINES, lambda stream: ledger.stage_lines(stream, warehouse)
    )
    assert_same_rows(
        ledger.build_staging_report(warehouse),
        run_duckdb_query(odd_folder, streams_sql.STREAM_CSV_INGEST),
    )


def test_account_state_matches_batch_query_after_replay(arrive, warehouse, odd_folder):
    run_in_three_batches(
        arrive,
        odd_fund.ledger(),
        LEDGER,
        lambda stream: ledger.track_account_state(stream, warehouse),
    )
    assert_same_rows(
        ledger.get_account_state_table(warehouse).read(),
        run_duckdb_query(odd_folder, streams_sql.STREAM_FORECAST_STATE),
    )


def test_upsert_matches_batch_query_after_replay(arrive, warehouse, tables, odd_folder):
    def make_job(stream):
        return ledger.merge_updates(stream, tables.ledger, warehouse)

    run_in_three_batches(arrive, odd_fund.updates(), LEDGER_UPDATES, make_job)
    store = LedgerStore(warehouse)
    expected = run_duckdb_query(odd_folder, maintenance_sql.LEDGER_UPSERT)
    assert_same_rows(store.ledger.read().select(expected.column_names), expected)
    assert sorted(
        row.update_id for row in store.ledger.read().filter("NOT was_booked").collect()
    ) == [5, 6, 7, 8, 14]
    assert store.quarantine.read().count() == 4
