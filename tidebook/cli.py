"""Command-line interface for running the three stages of the forecasting job, individually or end to end."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from tidebook.config import MODEL_SETTINGS, TIMELINE, ModelSettings, Timeline
from tidebook.operators.quality import KeyViolationError
from tidebook.plans.ingest import RAW_INPUTS, MalformedLineError
from tidebook.plans.stages import ForecastJob
from tidebook.schemas import PROFILE, USER_ID
from tidebook.session import build_session
from tidebook.sources.calendars import build_holiday_table
from tidebook.sources.forecast_files import FORECAST_FILES, ForecastOverflowError
from tidebook.sources.raw_lines import HiddenFileError
from tidebook.sources.warehouse import MissingInputError, Warehouse

logger = logging.getLogger(__name__)

_COMMANDS = {
    "ingest": "load the raw files into the six base tables",
    "features": "build the daily, feature and training tables",
    "forecast": "train the blend and write the forecast",
    "run": "do all three in order",
}
_DATES = {
    "history_start": "first day of every series",
    "train_start": "first day that models train on",
    "valid_start": "first validation day",
    "history_end": "last observed day",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidebook",
        description="Forecast a fund's daily purchases and redemptions.",
    )
    parser.set_defaults(by=[], causal=False, database=None, builtin_holidays=False)
    parser.set_defaults(
        round_limit=MODEL_SETTINGS.round_limit, patience=MODEL_SETTINGS.patience
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, summary in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=summary, formatter_class=argparse.ArgumentDefaultsHelpFormatter
        )
        add = subparser.add_argument
        add(
            "--warehouse",
            required=True,
            help="folder that holds the job's tables and the forecast files",
        )
        if name in ("ingest", "run"):
            add(
                "--input",
                required=True,
                help=f"folder with {', '.join(RAW_INPUTS.values())} and holidays",
            )
            add(
                "--builtin-holidays",
                action="store_true",
                help="use the built-in holiday list instead of an input",
            )
            add(
                "--database",
                help="also register the base tables in the catalog under this name",
            )
        if name in ("features", "run"):
            add(
                "--by",
                nargs="+",
                default=[],
                choices=list(PROFILE.columns),
                help="one series per value of these",
            )
        if name in ("forecast", "run"):
            add(
                "--causal",
                action="store_true",
                help="train without features of the day that is predicted",
            )
            add(
                "--round-limit",
                type=int,
                default=MODEL_SETTINGS.round_limit,
                help="most trees per boosted model",
            )
            add(
                "--patience",
                type=int,
                default=MODEL_SETTINGS.patience,
                help="trees without progress before a stop",
            )
        if name == "run":
            add(
                "--resume",
                action="store_true",
                help="skip the stages that an earlier run has finished",
            )
        for setting, help_text in _DATES.items():
            option = f"--{setting.replace('_', '-')}"
            add(
                option,
                type=date.fromisoformat,
                default=getattr(TIMELINE, setting),
                metavar="DATE",
                help=help_text,
            )
        add(
            "--horizon-days",
            type=int,
            default=TIMELINE.horizon_days,
            help="days to forecast",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if USER_ID in args.by and len(args.by) > 1:
        parser.error(f"--by {USER_ID} cannot be combined with other columns")
    try:
        timeline = Timeline(
            **{field.name: getattr(args, field.name) for field in fields(Timeline)}
        )
        settings = ModelSettings(round_limit=args.round_limit, patience=args.patience)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidebook").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), args.warehouse)
    try:
        _dispatch(
            ForecastJob(
                warehouse,
                tuple(args.by),
                timeline,
                settings,
                args.causal,
                args.database,
            ),
            args,
        )
    except (
        MissingInputError,
        HiddenFileError,
        MalformedLineError,
        KeyViolationError,
        ForecastOverflowError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0


def _dispatch(job: ForecastJob, args: argparse.Namespace) -> None:
    holidays_df = (
        build_holiday_table(job.warehouse.spark) if args.builtin_holidays else None
    )
    if args.command == "ingest":
        job.ingest(args.input, holidays_df)
    elif args.command == "features":
        job.features()
    else:
        forecast_df = (
            job.forecast()
            if args.command == "forecast"
            else job.run(args.input, holidays_df, args.resume)
        )
        logger.info(
            "%d forecast rows are in %s",
            forecast_df.count(),
            job.warehouse.path(FORECAST_FILES),
        )
