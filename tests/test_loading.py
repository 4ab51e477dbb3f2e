"""Tests for the raw file format and the three ingestion modes. All malformed lines are synthetic."""

from __future__ import annotations

import gzip
from contextlib import nullcontext
from decimal import Decimal
from unittest.mock import Mock

import pytest

from tests.support import collect_column, day, make_ledger_line, make_raw_lines_df
from tidebook.operators import joins, parsing
from tidebook.operators.parsing import parse_lines
from tidebook.operators.quality import KeyViolationError
from tidebook.plans import ingest
from tidebook.schemas import HOLIDAYS, LEDGER, PROFILE
from tidebook.sources.raw_lines import HiddenFileError, read_text_lines
from tidebook.sources.scratch import materialize
from tidebook.sources.warehouse import MissingInputError


def write_csv(folder, name, lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(
        "".join(f"{line}\r\n" for line in ["header", *lines]).encode("utf-8-sig")
    )
    return str(folder)


def get_rejection_reasons(spark, lines, table):
    return collect_column(
        parse_lines(make_raw_lines_df(spark, {"a.csv": lines}), table),
        "reason",
        ["line_no"],
    )[1:]


def test_rejection_reason_is_first_failed_check(spark):
    expected = {
        make_ledger_line('"007"', '"20140105"', '""', r'"\N"', r"\N", "-0.5"): None,
        "": "shape",
        make_ledger_line("x", "y") + ",": "shape",
        make_ledger_line(1, 20140105, '"1'): "shape",
        make_ledger_line("x", "y", "z"): "user_id",
        make_ledger_line(2**63): "user_id",
        make_ledger_line('""'): "user_id",
        make_ledger_line(1, 20130229, "z"): "date",
        make_ledger_line(1, 2014015): "date",
        make_ledger_line(1, 20140105, '"1,5"'): "amount",
        make_ledger_line(1, 20140105, *[0] * 15, "1.005"): "amount",
        make_ledger_line(1, 20140105, *[0] * 15, "1\n"): "amount",
    }
    assert get_rejection_reasons(spark, list(expected), LEDGER) == list(
        expected.values()
    )


def test_parsing_preserves_string_values(spark):
    lines = [
        '1,0,5,"a, ""b"""',
        "2,0,5, c ",
        '3,0,5,""',
        r"4,0,5,\N",
        r"5,0,5,\Nx",
        '6,0,5,""""',
    ]
    valid_df = parsing.select_valid_rows(
        parse_lines(make_raw_lines_df(spark, {"a.csv": lines}), PROFILE), PROFILE
    )
    assert collect_column(valid_df, "constellation", ["user_id"]) == [
        'a, "b"',
        " c ",
        None,
        None,
        r"\Nx",
        '"',
    ]


def test_rejects_missing_or_overlong_holiday_name(spark):
    lines = ["20140101,New Year", "20140102,", "20140103," + "x" * 51]
    assert get_rejection_reasons(spark, lines, HOLIDAYS) == [
        None,
        "holiday_name",
        "holiday_name",
    ]


def test_load_deduplicates_rows_and_rejects_key_conflicts(spark, warehouse):
    files = {
        "a.csv": [
            make_ledger_line(1, 20140105, "1.5"),
            make_ledger_line(2, 20140105, 0),
            make_ledger_line(2, 20140105, 0),
        ],
        "b.csv": [
            make_ledger_line("01", 20140105, '"1.50"'),
            make_ledger_line(2),
            make_ledger_line(1, 20140105, "bad"),
        ],
    }
    for _ in range(2):
        result = ingest.load_lines(
            make_raw_lines_df(spark, files), warehouse, "balance"
        )
    assert [row[:3] for row in result.rows.collect()] == [
        (1, day("2014-01-05"), Decimal("1.5"))
    ]
    assert result.row_count == 1
    assert collect_column(result.rejected, "reason", ["file_name", "line_no"]) == [
        *["key_conflict"] * 3,
        "amount",
    ]


def load_and_verify_duplicate_and_conflict(spark, warehouse):
    """Load 300 users, with an exact duplicate for user 1 and a conflicting amount for user 2, and verify the result."""
    files = {
        "a.csv": [
            make_ledger_line(user_id, 20140105, user_id) for user_id in range(300)
        ],
        "b.csv": [
            make_ledger_line(1, 20140105, 1),
            make_ledger_line(2, 20140105, 9),
            make_ledger_line(3, 20140105, "bad"),
        ],
    }
    result = ingest.load_lines(make_raw_lines_df(spark, files), warehouse, "balance")
    assert collect_column(result.rows, "balance_today", ["user_id"]) == [
        0,
        1,
        *range(3, 300),
    ]
    assert collect_column(result.rejected, "reason", ["file_name", "line_no"]) == [
        "key_conflict",
        "key_conflict",
        "amount",
    ]


def test_conflict_check_compares_only_rows_with_duplicate_keys(
    spark, warehouse, monkeypatch
):
    for func_name in ("settled_rows", "conflicting_keys"):
        monkeypatch.setattr(ingest, func_name, Mock(wraps=getattr(parsing, func_name)))
    monkeypatch.setattr(
        ingest, "staged", lambda df, label: nullcontext(materialize(df, label))
    )
    load_and_verify_duplicate_and_conflict(spark, warehouse)
    compared_dfs = [
        ingest.settled_rows.call_args.args[0],
        *ingest.conflicting_keys.call_args.args[:2],
    ]
    assert [collect_column(df, "user_id", ["user_id"]) for df in compared_dfs] == [
        [1, 1, 2, 2],
        [1, 1, 2, 2],
        [1],
    ]


def test_bloom_filter_false_positives_are_loaded_once(spark, warehouse, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    load_and_verify_duplicate_and_conflict(spark, warehouse)


def test_file_loads_are_atomic_incremental_and_idempotent(spark, warehouse):
    batches = [
        {"bad.csv": [make_ledger_line(3), ""]},
        {
            "first.csv": [make_ledger_line(1), make_ledger_line(2)],
            "twice.csv": [make_ledger_line(4), make_ledger_line("04")],
        },
        {
            "first.csv": [make_ledger_line(1), make_ledger_line(2)],
            "x/" * 200: [make_ledger_line(1)],
        },
    ]
    store = ingest.AtomicFileStore(warehouse, "balance")
    for files in batches:
        store.load(make_raw_lines_df(spark, files))
    loaded_rows = sorted(store.rows().select("file_name", "user_id").collect())
    assert loaded_rows == [("first.csv", 1), ("first.csv", 2), ("x/" * 200, 1)]


def test_row_counts_of_redelivered_files_match_load_status(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(parsing, "_STRETCH_LINES", 2)
    store = ingest.AtomicFileStore(warehouse, "balance")
    valid_lines = [make_ledger_line(user_id) for user_id in (1, 2, 3)]
    assert store.rows().count() == 0
    store.load(
        make_raw_lines_df(
            spark,
            {
                "kept": valid_lines,
                "emptied": valid_lines,
                "spoiled": valid_lines,
                "mended": [""],
            },
        )
    )
    store.load(
        make_raw_lines_df(
            spark, {"emptied": [], "spoiled": [""], "mended": valid_lines[:2]}
        )
    )
    reported_counts = dict(
        store.verdicts.read().select("file_name", "loaded_rows").collect()
    )
    assert reported_counts == {"kept": 3, "emptied": 0, "spoiled": 0, "mended": 2}
    assert dict(store.rows().groupBy("file_name").count().collect()) == {
        "kept": 3,
        "mended": 2,
    }


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    folder = write_csv(
        tmp_path / "in",
        "long.csv",
        ["" if n % 50 == 0 else f"line {n}" for n in range(2, 3001)],
    )
    (tmp_path / "in" / "short.csv.gz").write_bytes(
        gzip.compress(b"header\nline 2\nline 3")
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = read_text_lines(small_split_session, folder).collect()
    assert len({(row.file_name, row.line_no) for row in lines}) == len(lines) == 3003
    for row in lines:
        assert row.line_text == (
            "header"
            if row.line_no == 1
            else f"line {row.line_no}" if row.line_no % 50 else ""
        )


@pytest.mark.parametrize(
    ("line", "error", "message"),
    [
        ("", ingest.MalformedLineError, "b.csv line 3: bad shape"),
        (
            make_ledger_line(3, 20140105, "1e3"),
            ingest.MalformedLineError,
            "b.csv line 3: bad amount",
        ),
        (
            f"{make_ledger_line(3)}\r{make_ledger_line(4)}",
            ingest.MalformedLineError,
            "b.csv line 3: bad shape",
        ),
        (
            f"{make_ledger_line(3)}\r",
            ingest.MalformedLineError,
            "b.csv line 3: bad amount",
        ),
        (make_ledger_line(1), KeyViolationError, "'user_id': 1"),
    ],
    ids=["blank line", "exponent", "lone CR", "doubled CR", "repeated key"],
)
def test_failed_folder_load_leaves_table_unchanged(
    warehouse, tmp_path, line, error, message
):
    folder = write_csv(tmp_path / "in", "a.csv", [make_ledger_line(1)])
    ingest.load_folder(folder, warehouse, "balance")
    write_csv(tmp_path / "in", "b.csv", [make_ledger_line(2), line])
    with pytest.raises(error, match=message):
        ingest.load_folder(folder, warehouse, "balance")
    assert warehouse.read("balance").collect() == [(1, day("2014-01-05"), *[None] * 16)]


def test_hidden_files_that_spark_would_skip_are_reported(warehouse, tmp_path):
    for name in ("a.csv", "_b.csv", ".c.CSV.gz", "_notes.txt"):
        folder = write_csv(tmp_path / "in", name, [])
    (tmp_path / "in" / "_empty.csv").touch()
    with pytest.raises(HiddenFileError, match=": .c.CSV.gz, _b.csv$"):
        ingest.load_folder(folder, warehouse, "balance")


def test_missing_inputs_are_reported_by_name(spark, tmp_path):
    write_csv(tmp_path / "ledger_csv", "a.csv", [])
    write_csv(tmp_path / "yield_csv", "a.csv", [])
    with pytest.raises(
        MissingInputError, match="profile_csv, interbank_csv, holidays$"
    ):
        ingest.RawInputs.in_folder(spark, str(tmp_path))
