"""A three-stage pipeline from raw files to the forecast file: ingestion, feature engineering and modelling.

Stages exchange data only through the warehouse. Progress is recorded there too, so an interrupted run can resume and
no stage reads partially overwritten upstream tables.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidebook.config import MODEL_SETTINGS, TIMELINE, ModelSettings, Timeline
from tidebook.plans.features import FeatureRun, run_features
from tidebook.plans.ingest import RawInputs, run_ingest
from tidebook.plans.modelling import FORECAST_TABLE, run_modelling
from tidebook.sources import files
from tidebook.sources.tables import FundTables
from tidebook.sources.warehouse import MissingInputError, Warehouse

logger = logging.getLogger(__name__)

STAGES = ("ingest", "features", "forecast")
_PROGRESS_FILE = "_finished_stages"


@dataclass(frozen=True)
class ForecastJob:
    """The forecast pipeline, with one method per stage and `run` to execute them all."""

    warehouse: Warehouse
    keys: Sequence[str] = ()
    timeline: Timeline = TIMELINE
    settings: ModelSettings = MODEL_SETTINGS
    causal: bool = False
    database: str | None = None

    def ingest(self, input_folder: str, holidays: DataFrame | None = None) -> DataFrame:
        """Load the raw inputs into the base tables, and return the load report."""
        inputs = RawInputs.in_folder(self.warehouse.spark, input_folder, holidays)
        with self._stage("ingest", _get_source_id(input_folder, holidays)):
            return run_ingest(inputs, self.warehouse, self.timeline, self.database)

    def features(self) -> FeatureRun:
        """Build the daily, feature and training tables from the base tables."""
        with self._stage("features"):
            return run_features(
                FundTables.in_warehouse(self.warehouse),
                self.warehouse,
                self.keys,
                self.timeline,
            )

    def forecast(self) -> DataFrame:
        """Train on the training table, write the forecast files and return the forecast."""
        with self._stage("forecast"):
            holidays = FundTables.in_warehouse(self.warehouse).holidays
            return run_modelling(
                self.warehouse, holidays, self.timeline, self.settings, self.causal
            )

    def run(
        self, input_folder: str, holidays: DataFrame | None = None, resume: bool = False
    ) -> DataFrame:
        """Run all stages. With `resume`, skip those that have already finished with the same arguments."""

        def should_skip(name: str, source: str = "") -> bool:
            return resume and self._finished().get(name) == self._arguments(
                name, source
            )

        if not should_skip("ingest", _get_source_id(input_folder, holidays)):
            self.ingest(input_folder, holidays)
        if not should_skip("features"):
            self.features()
        return (
            self.warehouse.read(FORECAST_TABLE)
            if should_skip("forecast")
            else self.forecast()
        )

    def finished_stages(self) -> tuple[str, ...]:
        """Return the stages whose tables are complete and up to date with their upstream stage."""
        return tuple(self._finished())

    @contextmanager
    def _stage(self, name: str, source: str = "") -> Iterator[None]:
        """Invalidate this stage and all downstream stages on entry, and mark it as finished on success."""
        required = STAGES[: STAGES.index(name)]
        finished_upstream = {
            stage: arguments
            for stage, arguments in self._finished().items()
            if stage in required
        }
        if tuple(finished_upstream) != required:
            raise MissingInputError(
                f"stage {name} needs a finished {required[-1]} stage in {self.warehouse.root}"
            )
        logger.info("starting stage %s", name)
        self._record(finished_upstream)
        yield
        self._record(finished_upstream | {name: self._arguments(name, source)})

    def _arguments(self, name: str, source: str) -> str:
        stage_args = {
            "ingest": [source, self.database],
            "features": self.keys,
            "forecast": [self.settings, self.causal],
        }
        return repr([*stage_args[name], self.timeline])

    def _finished(self) -> dict[str, str]:
        lines = files.read_text(
            self.warehouse.spark, self.warehouse.path(_PROGRESS_FILE)
        ).splitlines()
        return {
            name: arguments
            for name, _, arguments in (line.partition(" ") for line in lines)
            if name in STAGES
        }

    def _record(self, stages: Mapping[str, str]) -> None:
        text = "".join(f"{name} {arguments}\n" for name, arguments in stages.items())
        files.write_text(
            self.warehouse.spark, self.warehouse.path(_PROGRESS_FILE), text
        )


def _get_source_id(input_folder: str, holidays: DataFrame | None) -> str:
    """Identify the ingestion source by its folder, plus a hash of `holidays` if passed separately."""
    if holidays is None:
        return str(input_folder)
    return f"{input_folder} with holidays {holidays.selectExpr('bit_xor(xxhash64(*))').first()[0]}"
