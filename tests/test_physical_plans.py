"""Tests for the physical plan properties that determine how the jobs scale to a large ledger."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tests.support import assert_same_rows, run_duckdb_query
from tidebook.operators.parsing import (
    conflicting_keys,
    parse_lines,
    rejected_lines,
    settled_rows,
)
from tidebook.plans.maintenance import LedgerStore
from tidebook.queries import (
    audits,
    audits_sql,
    baselines,
    features,
    flows,
    maintenance,
    maintenance_sql,
)
from tidebook.queries.common import training_rows
from tidebook.schemas import CITY_KEYS, FUND_KEYS, USER_KEYS, LEDGER
from tidebook.sources.raw_lines import read_line_table
from tidebook.sources.scratch import materialize
from tidebook.sources.tables import FundTables
from tidebook.sources.warehouse import Warehouse

# Matches one side of a sort-merge join that scans a bucketed table without an exchange.
BUCKETED_JOIN_PATTERN = (
    r"Sort \[user_id.*\n(?:(?!.*(?:Exchange|Join|Scan)).*\n)*.*FileScan.*Bucketed: true"
)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return no_broadcast_session


@pytest.fixture(scope="module")
def plan_of(session, odd_folder):
    return lambda query, *args: get_physical_plan(query(session, odd_folder, *args))


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_shuffle_keys(plan):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    ]


def get_ledger_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "user_ledger" in line
    ]


@pytest.mark.parametrize("keys", [FUND_KEYS, CITY_KEYS, USER_KEYS])
def test_training_table_scans_ledger_once_and_runs_in_jvm(plan_of, keys):
    plan = plan_of(training_rows, keys)
    assert len(get_ledger_scans(plan)) == 1
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow|Expand", plan)


def test_account_features_need_one_shuffle(plan_of):
    assert get_shuffle_keys(plan_of(training_rows, USER_KEYS)) == ["user_id"]
    for query in (
        baselines.user_best_blend,
        baselines.user_recursive_forecast,
        audits.user_date_coverage,
    ):
        assert get_shuffle_keys(plan_of(query)) == ["user_id"]


def test_ledger_is_preaggregated_before_shuffle_by_city(plan_of):
    plan = plan_of(training_rows, CITY_KEYS)
    assert get_shuffle_keys(plan) == ["city", "city, report_date", "user_id", "user_id"]
    assert re.search(
        r"Exchange hashpartitioning\(city#\d+, report_date.*\n.*partial_sum", plan
    )
    assert re.search(
        r"Exchange hashpartitioning\(user_id.*\n.*partial_collect_set", plan
    )


def test_scan_pushes_down_date_filter_and_prunes_columns(plan_of):
    (scan,) = get_ledger_scans(plan_of(flows.weekly_flow_comparison))
    assert (
        "GreaterThanOrEqual(report_date,2013-07-01), LessThanOrEqual(report_date,2014-08-31)"
        in scan
    )
    assert (
        "struct<user_id:bigint,report_date:date,purchase:decimal(20,2),redeem:decimal(20,2)>"
        in scan
    )


def test_skewed_date_is_not_shuffled_to_single_task(plan_of):
    assert get_shuffle_keys(plan_of(features.ledger_asof_rates)) == [
        "user_id, report_date"
    ]
    ranking_plan = plan_of(flows.top_daily_redeemers)
    assert re.search(
        r"Exchange hashpartitioning\(report_date.*\n.*WindowGroupLimit.*Partial",
        ranking_plan,
    )


def test_preview_scans_only_five_days(plan_of):
    (scan,) = get_ledger_scans(plan_of(audits.training_table_preview))
    assert (
        "GreaterThanOrEqual(report_date,2013-07-01), LessThanOrEqual(report_date,2013-07-05)"
        in scan
    )


def test_key_violation_audit_uses_one_scan_and_no_join(session, plan_of, odd_folder):
    plan = plan_of(audits.ledger_key_violations)
    assert len(get_ledger_scans(plan)) == 1 and "Join" not in plan
    expected = run_duckdb_query(odd_folder, audits_sql.LEDGER_KEY_VIOLATIONS)
    assert_same_rows(audits.ledger_key_violations(session, odd_folder), expected)


def test_rollup_refresh_works_without_auto_broadcast(session, odd_folder):
    expected = run_duckdb_query(odd_folder, maintenance_sql.CITY_ROLLUP_REFRESH)
    assert_same_rows(maintenance.city_rollup_refresh(session, odd_folder), expected)


def test_reading_updated_ledger_shuffles_only_updated_keys(
    session, odd_folder, tmp_path
):
    tables = FundTables.in_folder(session, odd_folder)
    store = LedgerStore(Warehouse(session, str(tmp_path)))
    store.build(tables.ledger)
    store.apply(tables.updates)
    assert (
        len(re.findall(BUCKETED_JOIN_PATTERN, get_physical_plan(store.ledger.read())))
        == 2
    )


def test_load_does_not_shuffle_raw_text_of_accepted_lines(session, odd_folder):
    lines_df = read_line_table(session, odd_folder, "ledger_csv")
    parsed_df = materialize(parse_lines(lines_df, LEDGER), "parsed")
    deduplicated_df = settled_rows(parsed_df, LEDGER)
    conflicts_df = conflicting_keys(
        parsed_df, materialize(deduplicated_df, "rows"), LEDGER
    )
    assert "line_text" not in get_physical_plan(deduplicated_df) + get_physical_plan(
        conflicts_df
    )
    rejected_plan = get_physical_plan(
        rejected_lines(
            lines_df, parsed_df, materialize(conflicts_df, "conflicts"), LEDGER
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(file_name.*\n.*line_text.*\n.*BroadcastHashJoin.*sieve_bits",
        rejected_plan,
    )


def test_wide_window_output_is_projected_once(plan_of):
    assert re.search(
        r"BroadcastHashJoin.*\n.*Project.*\n.*Window \[stddev_pop",
        plan_of(training_rows, USER_KEYS),
    )
