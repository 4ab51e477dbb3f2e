"""End-to-end tests of the job, from CSV input to the forecast file, run stage by stage and through the CLI."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from tests import odd_fund
from tests.support import assert_same_rows, run_duckdb_query
from tidebook import cli
from tidebook.config import ModelSettings
from tidebook.feature_names import FAMILIES
from tidebook.operators.training import pack_feature_arrays
from tidebook.plans import stages
from tidebook.plans.stages import ForecastJob
from tidebook.queries import loading_sql, modelling
from tidebook.sources.calendars import build_holiday_table
from tidebook.sources.warehouse import MissingInputError, Warehouse


def stop(*_):
    raise InterruptedError


@pytest.fixture(scope="module")
def unbroken(spark, odd_folder):
    return modelling.csv_to_forecast(spark, odd_folder)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Write the edge-case dataset to CSV files, run the CLI on them and return the resulting warehouse."""
    root = tmp_path_factory.mktemp("command_line")
    typed_tables = odd_fund.build_typed_tables()
    holiday_lines = [
        f"{row['holiday_date']:%Y%m%d},{row['holiday_name']}"
        for row in typed_tables["holidays"]
    ]
    for name, files in (
        odd_fund.build_raw_files(typed_tables) | {"holidays": {"days": holiday_lines}}
    ).items():
        (root / "in" / name).mkdir(parents=True)
        for file_index, lines in enumerate(files.values()):
            text = "".join(
                line.replace("\n", " ") + "\r\n" for line in ["header", *lines]
            )
            (root / "in" / name / f"{file_index}.csv").write_bytes(
                text.encode("utf-8-sig")
            )
    arguments = [
        "run",
        "--input",
        f"{root}/in",
        "--warehouse",
        f"{root}/out",
        "--round-limit",
        "3",
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        assert cli.main([*arguments, "--database", "odd_fund"]) == 0
    return Warehouse(spark, f"{root}/out")


def test_csv_files_and_line_tables_produce_same_load_report_and_forecast(
    finished, unbroken, odd_folder
):
    assert_same_rows(
        finished.read("load_report"),
        run_duckdb_query(odd_folder, loading_sql.INGEST_WAREHOUSE),
    )
    assert_same_rows(finished.read("forecast"), unbroken, tolerance=0)


def test_forecast_csv_matches_forecast_table(finished):
    (csv_path,) = Path(finished.path("forecast_csv")).glob("*.csv")
    expected_lines = [
        ",".join(map(str, row[:3]))
        for row in sorted(finished.read("forecast").collect())
    ]
    assert len(expected_lines) == 30
    assert csv_path.read_text(encoding="utf-8").splitlines() == [
        "\N{BYTE ORDER MARK}report_date,purchase,redeem",
        *expected_lines,
    ]


def test_job_writes_all_output_tables(spark, finished):
    base_tables = {
        "balance",
        "profile",
        "fund_yield",
        "interbank_rate",
        "calendar",
        "holidays",
    }
    assert {table.name for table in spark.catalog.listTables("odd_fund")} == base_tables
    assert spark.table("odd_fund.calendar").count() == 457
    assert {"balance_quarantine", "daily", "models"} <= set(finished.names())
    assert len(finished.read("training").columns) == 80
    for family, columns in FAMILIES.items():
        features_df = finished.read(f"{family}_features")
        assert features_df.columns == ["report_date", *columns]
        assert features_df.count() == (
            457 if family in ("calendar", "holiday", "market") else 427
        )


def test_job_writes_model_and_forecast_reports(finished):
    model_report = {row.member: row for row in finished.read("model_report").collect()}
    forecast_rows = finished.read("forecast").collect()
    assert model_report["blend"][1:4] == forecast_rows[0][3:6]
    fit_report = {
        row.member: row
        for row in finished.read("fit_report").filter("target = 'purchase'").collect()
    }
    assert 1 <= fit_report["a"].rounds <= 3
    assert (
        0 < fit_report["ridge"].train_r_squared < 1
        and 0 < fit_report["ridge"].refit_r_squared < 1
    )
    august_rows = finished.read("daily").filter("report_date >= '2014-08-01'").collect()
    for row in finished.read("forecast_means").collect():
        assert row.actual_mean == pytest.approx(
            float(sum(daily_row[row.target] for daily_row in august_rows)) / 31
        )
        assert row.forecast_mean == pytest.approx(
            sum(daily_row[row.target] for daily_row in forecast_rows) / 30
        )


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    warehouse, odd_folder, unbroken, monkeypatch
):
    job = ForecastJob(warehouse, settings=ModelSettings(round_limit=3))
    stage_funcs = {
        name: getattr(stages, name)
        for name in ("run_ingest", "run_features", "run_modelling")
    }

    def run_with_only(allowed_stage):
        for name, stage_func in stage_funcs.items():
            monkeypatch.setattr(
                stages, name, stage_func if name == allowed_stage else stop
            )
        return job.run(odd_folder, resume=True)

    for allowed_stage in ("run_ingest", "run_features"):
        with pytest.raises(InterruptedError):
            run_with_only(allowed_stage)
    assert_same_rows(run_with_only("run_modelling"), unbroken, tolerance=0)
    assert_same_rows(run_with_only(None), unbroken, tolerance=0)

    # Changing an argument reruns the stage that depends on it.
    with pytest.raises(InterruptedError):
        replace(job, causal=True).run(odd_folder, resume=True)
    assert job.finished_stages() == ("ingest", "features")

    # Changing the holidays reruns ingest. A partial ingest leaves tables inconsistent, so it blocks downstream stages.
    with pytest.raises(InterruptedError):
        job.run(odd_folder, build_holiday_table(warehouse.spark), resume=True)
    assert job.finished_stages() == ()
    with pytest.raises(MissingInputError, match="finished ingest"):
        job.features()


def test_cli_reports_missing_inputs(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert (
        cli.main(
            [
                "ingest",
                "--input",
                str(tmp_path),
                "--warehouse",
                str(tmp_path),
                "--builtin-holidays",
            ]
        )
        == 1
    )
    assert caplog.messages[-1].endswith(
        "ledger_csv, profile_csv, yield_csv, interbank_csv"
    )
    assert cli.main(["forecast", "--warehouse", str(tmp_path)]) == 1


@pytest.mark.parametrize(
    "arguments", [["--by", "user_id", "city"], ["--valid-start", "2020-01-01"]]
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(["features", "--warehouse", "unused", *arguments])
