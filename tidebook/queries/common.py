"""Shared query inputs and settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidebook.config import MODEL_SETTINGS, TIMELINE, ModelSettings
from tidebook.models.ensemble import checkpoint_examples
from tidebook.operators.series import build_daily_series
from tidebook.operators.training import build_training_table_from_inputs
from tidebook.schemas import CITY_KEYS, TARGET_COLUMNS
from tidebook.sources.scratch import materialize
from tidebook.sources.tables import FundTables

ROUND_LIMIT_SETTING = "spark.tidebook.roundLimit"


def get_model_settings(spark: SparkSession) -> ModelSettings:
    """Return the batch job's model settings, with `spark.tidebook.roundLimit` overriding the boosting round limit if set."""
    return ModelSettings(
        round_limit=int(
            spark.conf.get(ROUND_LIMIT_SETTING, str(MODEL_SETTINGS.round_limit))
        )
    )


def load_flow_series(
    spark: SparkSession, folder: str, keys: Sequence[str]
) -> DataFrame:
    """Load gap-filled daily purchases and redemptions for each series."""
    return build_daily_series(
        FundTables.in_folder(spark, folder), keys, TIMELINE, TARGET_COLUMNS
    )


def training_rows(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """Build the training table lazily, for queries that read it only once."""
    return build_training_table_from_inputs(
        FundTables.in_folder(spark, folder), keys, TIMELINE
    )


def materialize_training_table(
    spark: SparkSession, folder: str, keys: Sequence[str]
) -> DataFrame:
    """Materialize the training table to avoid recomputation in queries that read it multiple times."""
    return materialize(training_rows(spark, folder, keys), "training")


def materialize_examples(
    spark: SparkSession, folder: str, keys: Sequence[str] = CITY_KEYS
) -> DataFrame:
    """Build and checkpoint the boosting examples for all series, keyed by city by default."""
    return checkpoint_examples(
        materialize_training_table(spark, folder, keys), keys, TIMELINE
    )
