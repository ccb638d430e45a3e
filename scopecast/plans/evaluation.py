"""Jobs that split the training data and measure how well models generalize."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, try_divide, when

from scopecast.features.baseline import build_features
from scopecast.features.saved import get_modelling_tables
from scopecast.features.sizes import to_log_scale
from scopecast.functions.hashing import N_FOLDS, SEED
from scopecast.models.grouped import leave_one_group_out
from scopecast.models.linear import LinearModel
from scopecast.models.validation import (
    rmse_mean_and_std,
    predict_out_of_fold,
    summarize_folds,
    with_folds,
)
from scopecast.operators.ranking import add_row_numbers
from scopecast.operators.small import create_small_df
from scopecast.operators.splitting import assign_balanced_folds, stratified_split
from scopecast.schema import ENTITY_ID, TARGETS
from scopecast.session import materialize
from scopecast.sources.inputs import Inputs

VALIDATION_FRACTION = 0.2
# Inclusive lower bounds on revenue for the medium and large size bands.
MEDIUM_REVENUE, LARGE_REVENUE = 1e9, 1e10
RIDGE_PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0)


def balanced_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign the train companies to reproducible random folds whose sizes differ by at most one."""
    return assign_balanced_folds(
        Inputs.from_folder(spark, data_dir).train.select(ENTITY_ID),
        ENTITY_ID,
        n_folds,
        seed,
    )


def stratified_validation_split(
    spark: SparkSession,
    data_dir: str,
    fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the train companies into training and validation sets, stratified by region and size band."""
    revenue = col("revenue")
    size_band = (
        when(revenue.isNull(), "unknown")
        .when(revenue < MEDIUM_REVENUE, "small")
        .when(revenue < LARGE_REVENUE, "medium")
        .otherwise("large")
    )
    companies = Inputs.from_folder(spark, data_dir).train.select(
        ENTITY_ID, "region_code", size_band.alias("size_band")
    )
    return stratified_split(
        companies, ENTITY_ID, ["region_code", "size_band"], fraction, seed
    )


def ridge_penalty_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Sequence[float] = RIDGE_PENALTIES,
) -> DataFrame:
    """Tune the ridge penalty by cross-validation to stabilize the log-linear model under multicollinearity."""
    tables = get_modelling_tables(spark, data_dir, output_dir)
    train = with_folds(to_log_scale(tables.train), ENTITY_ID)
    rows = []
    for target, folds in summarize_folds(train, tables.spec.selected, TARGETS).items():
        if folds.training:
            trials = [
                (
                    penalty,
                    *rmse_mean_and_std(
                        folds.scores(partial(LinearModel.fit, penalty=penalty))
                    ),
                )
                for penalty in sorted(penalties)
            ]
            best_trial = min(reversed(trials), key=lambda trial: trial[1])
            rows += [(target, *trial, trial is best_trial) for trial in trials]
    schema = "target_name string, penalty double, mean_rmse double, std_rmse double, is_best boolean"
    return create_small_df(spark, rows, schema)


def leave_one_country_out_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the log-linear model generalizes to countries unseen in training. Errors are in log units."""
    tables = build_features(Inputs.from_folder(spark, data_dir), carry=["country_code"])
    errors = leave_one_group_out(
        to_log_scale(tables.train), "country_code", tables.spec.selected, TARGETS
    )
    return errors.select(
        "target_name", "country_code", "n_fit", "n_scored", "rmse", "mean_error"
    )


def error_by_revenue_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the baseline's cross-validated error by revenue decile, to show the largest companies' contribution."""
    tables = build_features(Inputs.from_folder(spark, data_dir))
    train = with_folds(tables.train, ENTITY_ID)
    features = tables.spec.selected
    folds = summarize_folds(train, features, TARGETS)
    predictions = predict_out_of_fold(
        train, features, TARGETS, folds, [ENTITY_ID, "revenue"]
    )
    errors = materialize(
        predictions.selectExpr(
            "target_name", ENTITY_ID, "revenue", "predicted - actual AS error"
        )
    ).dropna()
    decile_metrics = (
        add_row_numbers(errors, ["revenue", ENTITY_ID], ["target_name"])
        .groupBy(
            "target_name",
            expr("CAST(1 + 10 * position DIV group_size AS INT) AS decile"),
        )
        .agg(
            count("*").alias("n_companies"),
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
            expr("sqrt(avg(error * error)) AS rmse"),
            avg("error").alias("mean_error"),
            expr("sum(error * error) AS squared_error"),
        )
    )
    total_squared_error = F.sum("squared_error").over(Window.partitionBy("target_name"))
    return decile_metrics.withColumn(
        "error_share", try_divide("squared_error", total_squared_error)
    ).drop("squared_error")
