"""Jobs built on the linear model with log-transformed revenue and emissions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    inline,
    lit,
    struct,
    when,
)

from scopecast.features.baseline import build_features
from scopecast.features.saved import get_modelling_tables
from scopecast.features.sizes import to_log_scale
from scopecast.features.spec import HAS_SECTORS
from scopecast.functions.aggregates import total
from scopecast.functions.values import non_negative, fill_unknown
from scopecast.models.emissions import EmissionsModel
from scopecast.models.linear import LinearModel, predict_target
from scopecast.models.robust import fit_huber
from scopecast.models.validation import predict_out_of_fold, summarize_folds, with_folds
from scopecast.operators.columns import drop_null_rows, stack
from scopecast.operators.joins import join_lookup
from scopecast.operators.ranking import exact_percentile
from scopecast.operators.small import create_small_df
from scopecast.schema import COMPANY_SET, ENTITY_ID, PREDICTIONS, TARGETS
from scopecast.session import materialize
from scopecast.sources.inputs import Inputs
from scopecast.sources.storage import resolve_output_dir
from scopecast.sources.submission import write_submission

COVERAGE_PERCENT = 90

_EXPLANATION_SCHEMA = (
    "target_name string, entity_id bigint, feature_family string, "
    "contribution double, base_value double, predicted double"
)


def estimate_emissions_log_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Predict holdout emissions with a log-scale model, so that the largest companies do not dominate the fit.

    Predictions are back-transformed without bias correction, so they estimate medians rather than means.
    """
    tables = get_modelling_tables(spark, data_dir, output_dir)
    model = EmissionsModel.fit(tables.train, tables.spec, log_scale=True)
    predictions_df = materialize(model.predict(tables.holdout, ENTITY_ID))
    write_submission(
        predictions_df,
        f"{resolve_output_dir(spark, output_dir)}/submission",
        single_file,
    )
    return predictions_df


def explain_company_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose each holdout prediction into revenue, score, region, sector, activity and goal contributions.

    A feature family's ``contribution`` is in log units, relative to setting only that family's features to their
    training means; it is 0 if none of them is selected. The six contributions and ``base_value`` (the mean log
    target) sum to ln(1 + ``predicted``). Company and target pairs with no log model prediction are omitted.
    """
    tables = get_modelling_tables(spark, data_dir, output_dir)
    models = EmissionsModel.fit(tables.train, tables.spec, log_scale=True).models
    if not models:
        return create_small_df(spark, [], _EXPLANATION_SCHEMA)

    def explain(model: LinearModel) -> dict[str, Column]:
        contributions = [
            struct(
                lit(family).alias("feature_family"),
                model.contribution(columns).alias("contribution"),
            )
            for family, columns in tables.spec.families.items()
        ]
        return {
            "parts": array(contributions),
            "base_value": lit(model.intercept),
            "predicted": expm1(model.prediction()),
        }

    holdout_df = drop_null_rows(to_log_scale(tables.holdout), tables.spec.selected)
    long_df = stack(
        holdout_df,
        [ENTITY_ID],
        "target_name",
        {target: explain(model) for target, model in models.items()},
    )
    return long_df.select(
        "target_name", ENTITY_ID, inline("parts"), "base_value", "predicted"
    )


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percent: int = COVERAGE_PERCENT,
) -> DataFrame:
    """Compute holdout prediction intervals calibrated to cover ``percent`` of the out-of-fold residuals."""
    tables = get_modelling_tables(spark, data_dir, output_dir)
    train_df = with_folds(to_log_scale(tables.train), ENTITY_ID)
    features = tables.spec.selected
    folds = summarize_folds(train_df, features, TARGETS)
    out_of_fold_df = predict_out_of_fold(train_df, features, TARGETS, folds, [])
    errors_df = materialize(
        out_of_fold_df.selectExpr("target_name", "abs(predicted - actual) AS error")
    )
    half_widths_df = exact_percentile(errors_df, "error", percent, ["target_name"])

    models = {
        target: target_folds.final_model() for target, target_folds in folds.items()
    }
    prediction_cols = {
        target: {"value": predict_target(models, target)} for target in TARGETS
    }
    predictions_df = stack(
        to_log_scale(tables.holdout), [ENTITY_ID], "target_name", prediction_cols
    ).dropna()
    return join_lookup(
        predictions_df, half_widths_df, ["target_name"], "inner"
    ).selectExpr(
        "target_name",
        ENTITY_ID,
        "expm1(value) AS predicted",
        "expm1(value - percentile) AS lower_bound",
        "expm1(value + percentile) AS upper_bound",
        "percentile AS half_width",
    )


def emissions_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reported and estimated emissions to country, region and world level, and count companies with neither."""
    geo_cols = ["region_code", "country_code"]
    tables = build_features(Inputs.from_folder(spark, data_dir), carry=["country_code"])
    model = EmissionsModel.fit(tables.train, tables.spec, log_scale=True)
    to_estimate = ((col(COMPANY_SET) == "holdout") & col(HAS_SECTORS)).alias(
        "to_estimate"
    )
    scored_df = model.predict(
        tables.rows,
        to_estimate,
        *[fill_unknown(name).alias(name) for name in geo_cols],
        *TARGETS,
    )
    emission_cols = {
        target: {
            "reported": non_negative(target),
            "estimated": when(col("to_estimate"), col(prediction)),
        }
        for target, prediction in PREDICTIONS.items()
    }
    measures = {
        "n_reported": count("reported"),
        "n_estimated": count("estimated"),
        "n_uncovered": count_if(coalesce("reported", "estimated").isNull()),
        "reported_total": total("reported"),
        "estimated_total": total("estimated"),
    }
    country_totals_df = (
        stack(scored_df, geo_cols, "target_name", emission_cols)
        .groupBy("target_name", *geo_cols)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    region = col("region_code")
    country = col("country_code")
    all_label = lit("all")
    rollup_levels = {
        "country": {"region_code": region, "country_code": country},
        "region": {"region_code": region, "country_code": all_label},
        "world": {"region_code": all_label, "country_code": all_label},
    }
    return (
        stack(country_totals_df, ["target_name", *measures], "geo_level", rollup_levels)
        .groupBy("target_name", "geo_level", *geo_cols)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def robust_emissions_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the log model with Huber loss to limit the influence of outliers such as zero labels and unit errors."""
    tables = get_modelling_tables(spark, data_dir, output_dir)
    train_df = materialize(
        to_log_scale(tables.train).select(*tables.spec.selected, *TARGETS)
    )
    rows = []
    for target, (model, scale, objective) in fit_huber(
        train_df, tables.spec.selected, TARGETS
    ).items():
        terms = [
            ("intercept", model.intercept),
            *zip(tables.spec.names.values(), model.coefficients, strict=True),
        ]
        rows += [(target, *term, model.n_fit, scale, objective) for term in terms]
    numeric_fields = (
        "coefficient double, n_fit bigint, residual_scale double, objective double"
    )
    return create_small_df(
        spark, rows, f"target_name string, term string, {numeric_fields}"
    )
