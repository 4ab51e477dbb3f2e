"""Queries that train and evaluate the ensemble members and generate forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidebook.config import MODEL_SETTINGS, TIMELINE
from tidebook.forecasting.reconciliation import reconcile
from tidebook.forecasting.recursion import model_forecast
from tidebook.forecasting.state import build_exogenous_features
from tidebook.functions.sql import to_agg_columns, to_select_exprs
from tidebook.models import diagnostics, ensemble
from tidebook.models.ridge import (
    Ridge,
    example_moments,
    fit_ridge,
    fit_predict_ridge_per_series,
)
from tidebook.models.store import coefficient_table, load_models, save_models
from tidebook.operators.blending import blend, evaluate_fit, weight_literals
from tidebook.operators.joins import union_all
from tidebook.operators.training import (
    IS_VALID,
    build_last_day_features,
    examples,
    impute_features,
    lag_same_day_features,
)
from tidebook.plans import backtest
from tidebook.plans.features import store_training_table
from tidebook.plans.modelling import run_modelling
from tidebook.plans.stages import ForecastJob
from tidebook.queries.common import (
    get_model_settings,
    materialize_examples,
    materialize_training_table,
    training_rows,
)
from tidebook.schemas import CITY_KEYS, FUND_KEYS, USER_KEYS, DATE, TARGET_COLUMNS
from tidebook.session import create_local_dataframe, run_concurrently
from tidebook.sources.scratch import materialize
from tidebook.sources.tables import FundTables
from tidebook.sources.warehouse import Warehouse


def train_and_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the modelling job for the fund-level series and return its 30-day forecast."""
    return _train_and_forecast(spark, folder, FUND_KEYS)


def city_train_and_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train one ensemble across all cities and forecast each city."""
    return _train_and_forecast(spark, folder, CITY_KEYS)


def user_train_and_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train one ensemble across all accounts and forecast those with a row on the last day of history."""
    return _train_and_forecast(spark, folder, USER_KEYS)


def causal_train_and_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train and forecast all cities without same-day leakage, using the same feature definitions for both steps."""
    return _train_and_forecast(spark, folder, CITY_KEYS, causal=True)


def reconciled_city_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the city forecasts, scaled to sum to the fund-level forecast on each day."""
    jobs = {
        keys: partial(_train_and_forecast, spark, folder, keys)
        for keys in (CITY_KEYS, FUND_KEYS)
    }
    reconciled_df = reconcile(
        *run_concurrently(spark, jobs).values(), CITY_KEYS, TIMELINE
    )
    renamed_df = reconciled_df.withColumnRenamed("own_forecast", "city_forecast")
    return Warehouse.scratch(spark, "plan").write("reconciled_forecast", renamed_df)


def csv_to_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingestion, feature and modelling stages end to end, from raw files to forecast."""
    return ForecastJob(
        Warehouse.scratch(spark, "fund"), settings=get_model_settings(spark)
    ).run(folder, resume=True)


def boosted_a_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the leaf-limited boosted trees and return training and validation predictions for all cities."""
    return _fit_predict_boosted(spark, folder, "a")


def boosted_b_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the row-subsampled boosted trees and return training and validation predictions for all cities."""
    return _fit_predict_boosted(spark, folder, "b")


def early_stopping_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each boosted model's validation error per round, flagging the round selected by early stopping."""
    settings = get_model_settings(spark)
    fits = ensemble.stop_trees_early(materialize_examples(spark, folder), settings)
    points = [
        {
            "member": member,
            "target": target,
            "round_no": n,
            "valid_error": error,
            "is_best": n == fit.trees.rounds,
        }
        for (member, target), fit in fits.items()
        for n, error in enumerate(fit.errors, start=1)
    ]
    ddl = "member string, target string, round_no int, valid_error double, is_best boolean"
    return create_local_dataframe(spark, points, ddl).selectExpr(
        "*", f"{settings.round_limit} AS round_limit"
    )


def ensemble_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's city-level predictions for the validation month, and their blend using the best weights."""
    examples_df = materialize_examples(spark, folder)
    validation = ensemble.validate(examples_df, get_model_settings(spark))
    predictions = ensemble.predict_members(
        examples_df.filter(IS_VALID).drop("split"), validation.models
    )
    weighted_df = predictions.selectExpr("*", *weight_literals(validation.weights))
    return weighted_df.selectExpr(
        "*", f"{blend(ensemble.PREDICTION_COLUMNS)} AS blended"
    )


def ensemble_member_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return fund-level validation scores for each member and for the ensemble."""
    validation = ensemble.validate(
        materialize_examples(spark, folder, FUND_KEYS), get_model_settings(spark)
    )
    return create_local_dataframe(spark, validation.scores, ensemble.SCORES_DDL)


def model_fit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report stopping rounds and fit metrics before and after refitting for the six fund-level models."""
    examples_df = materialize_examples(spark, folder, FUND_KEYS)
    return diagnostics.fit_report(
        examples_df,
        *ensemble.validate_and_refit(examples_df, get_model_settings(spark)),
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each feature reduces city-level validation error, for each member and for the ensemble."""
    examples_df = materialize_examples(spark, folder)
    return diagnostics.feature_importance(
        examples_df, ensemble.validate(examples_df, get_model_settings(spark))
    )


def refit_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the six city-level models on all days, save them, and score the history with the reloaded models."""
    examples_df = materialize_examples(spark, folder)
    warehouse = Warehouse.scratch(spark, "models")
    _, refitted_models = ensemble.validate_and_refit(
        examples_df, get_model_settings(spark)
    )
    save_models(warehouse, refitted_models)
    models = load_models(warehouse)
    round_exprs = {
        f"rounds_{member}": _rounds_by_target_expr(models, member)
        for member in ensemble.TREE_MEMBERS
    }
    return ensemble.predict_members(examples_df.drop("split"), models).selectExpr(
        "*", *to_select_exprs(round_exprs)
    )


def ensemble_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the city-level modelling job from three past month-end origins, scoring it against actuals."""
    training_df = materialize_training_table(spark, folder, CITY_KEYS)
    holidays = FundTables.in_folder(spark, folder).holidays
    origins = backtest.monthly_origins(TIMELINE, 3)
    return backtest.ensemble_backtest(
        training_df, holidays, origins, TIMELINE, get_model_settings(spark)
    )


def ridge_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scaling parameters and coefficients of each target's ridge model, fitted across all cities."""
    return coefficient_table(
        spark,
        _fit_ridge(
            examples(training_rows(spark, folder, CITY_KEYS), CITY_KEYS, TIMELINE)
        ),
    )


def city_ridge_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a separate ridge model per city and target, and return its fit metrics and validation score."""
    examples_df = examples(training_rows(spark, folder, CITY_KEYS), CITY_KEYS, TIMELINE)
    predictions = fit_predict_ridge_per_series(
        examples_df, CITY_KEYS, MODEL_SETTINGS.ridge_penalty
    )
    return evaluate_fit(predictions, [*CITY_KEYS, "target"]).drop("valid_r_squared")


def user_pooled_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one ridge model per target across all accounts, and return each account's validation predictions."""
    training_df = materialize(
        impute_features(training_rows(spark, folder, USER_KEYS)), "training"
    )
    models = {"ridge": _fit_ridge(examples(training_df, USER_KEYS, TIMELINE))}
    validation_df = examples(
        training_df, [*USER_KEYS, *TARGET_COLUMNS], TIMELINE
    ).filter(IS_VALID)
    pivot_exprs = {
        f"{target}_predicted": f"max(predicted_ridge) FILTER (WHERE target = '{target}')"
        for target in TARGET_COLUMNS
    }
    return (
        ensemble.predict_members(validation_df, models)
        .groupBy(*USER_KEYS, DATE, *TARGET_COLUMNS)
        .agg(*to_agg_columns(**pivot_exprs))
    )


def same_day_leak_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure validation leakage by comparing city-level ridge models with and without same-day features."""

    def evaluate_variant(variant: str, features_df: DataFrame) -> DataFrame:
        examples_df = examples(features_df, CITY_KEYS, TIMELINE)
        predictions = ensemble.predict_members(
            examples_df, {"ridge": _fit_ridge(examples_df)}
        )
        variant_predictions = predictions.selectExpr(
            "*", f"'{variant}' AS variant", "predicted_ridge AS predicted"
        )
        return evaluate_fit(variant_predictions, ["target", "variant"])

    training_df = materialize_training_table(spark, folder, CITY_KEYS)
    variants = {
        "same_day": training_df,
        "causal": lag_same_day_features(training_df, CITY_KEYS),
    }
    jobs = {
        variant: partial(evaluate_variant, variant, features_df)
        for variant, features_df in variants.items()
    }
    return union_all(run_concurrently(spark, jobs).values())


def horizon_fixed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return calendar, holiday and forward-filled market and structure features per city and forecast day."""
    tables = FundTables.in_folder(spark, folder)
    return build_exogenous_features(
        build_last_day_features(tables, CITY_KEYS, TIMELINE),
        tables.holidays,
        CITY_KEYS,
        TIMELINE,
    )


def city_ridge_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return a recursive 30-day forecast for each city using only the ridge models."""
    training_df = materialize_training_table(spark, folder, CITY_KEYS)
    holidays = FundTables.in_folder(spark, folder).holidays
    models = {
        "ridge": _fit_ridge(
            examples(training_df, CITY_KEYS, TIMELINE), splits=("train", "valid")
        )
    }
    return model_forecast(
        training_df, holidays, CITY_KEYS, TIMELINE, models, {"ridge": 10}
    ).select(*CITY_KEYS, DATE, *TARGET_COLUMNS)


def _train_and_forecast(
    spark: SparkSession, folder: str, keys: Sequence[str], causal: bool = False
) -> DataFrame:
    tables = FundTables.in_folder(spark, folder)
    warehouse = Warehouse.scratch(spark, "forecast")
    store_training_table(tables, warehouse, keys)
    return run_modelling(
        warehouse, tables.holidays, TIMELINE, get_model_settings(spark), causal
    )


def _fit_predict_boosted(spark: SparkSession, folder: str, member: str) -> DataFrame:
    examples_df = materialize_examples(spark, folder)
    settings = get_model_settings(spark)
    fits = ensemble.stop_trees_early(examples_df, settings, [member])
    models = {member: {target: fits[member, target].trees for target in TARGET_COLUMNS}}
    predictions = ensemble.predict_members(examples_df, models).withColumnRenamed(
        f"predicted_{member}", "predicted"
    )
    round_exprs = {
        "rounds": _rounds_by_target_expr(models, member),
        "round_limit": str(settings.round_limit),
    }
    return predictions.selectExpr("*", *to_select_exprs(round_exprs))


def _rounds_by_target_expr(models: ensemble.Models, member: str) -> str:
    cases = " ".join(
        f"WHEN '{target}' THEN {trees.rounds}"
        for target, trees in models[member].items()
    )
    return f"CASE target {cases} END"


def _fit_ridge(
    examples_df: DataFrame, splits: Sequence[str] = ("train",)
) -> dict[str, Ridge]:
    return fit_ridge(example_moments(examples_df), splits, MODEL_SETTINGS.ridge_penalty)
