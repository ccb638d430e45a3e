"""Compare the linear models with two naive estimators."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    expm1,
    inline,
    lit,
    row_number,
    sqrt,
    struct,
)

from scopecast.features.baseline import build_features
from scopecast.features.sizes import log_column_names, with_log_sizes
from scopecast.functions.aggregates import (
    mean_absolute_error,
    mean_squared_error,
    root_mean_squared_error,
    weighted_mean,
)
from scopecast.models.linear import LinearModel
from scopecast.models.moments import Moments
from scopecast.models.validation import (
    FOLD,
    Folds,
    predict_by_model_index,
    summarize_folds,
    with_folds,
)
from scopecast.operators.columns import drop_null_rows
from scopecast.operators.small import create_small_df
from scopecast.schema import ENTITY_ID, TARGETS
from scopecast.sources.inputs import Inputs

_COMPARISON_SCHEMA = "target_name string, model_name string, train_rmse double, cv_rmse double, cv_mae double, model_rank int"


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four estimators on the same rows and folds, with training and cross-validated error in target units.

    The estimators are the mean, a fixed ratio to revenue, the linear model and the log-linear model.
    One pass computes the fold statistics for all estimators, and a second pass evaluates them.
    """
    tables = build_features(Inputs.from_folder(spark, data_dir))
    features = tables.spec.selected
    train = with_folds(
        drop_null_rows(with_log_sizes(tables.train), features), ENTITY_ID
    )
    # Revenue can only be null if it is not a selected feature. Fill it so the other estimators do not lose those rows.
    train = train.withColumn("known_revenue", coalesce("revenue", lit(0.0)))
    columns = list(
        dict.fromkeys(["known_revenue", *features, *log_column_names(features)])
    )
    folds = summarize_folds(train, columns, [*TARGETS, *log_column_names(TARGETS)])
    targets = [
        target for target in TARGETS if target in folds and folds[target].training
    ]
    if not targets:
        return create_small_df(spark, [], _COMPARISON_SCHEMA)
    error_exprs = [
        expr
        for target in targets
        for expr in _fold_error_exprs(target, features, folds)
    ]
    fold_metrics = (
        train.groupBy(FOLD)
        .agg(array(*error_exprs).alias("outcomes"))
        .select(inline("outcomes"))
    )
    model_metrics = fold_metrics.groupBy("target_name", "model_name", "place").agg(
        sqrt(weighted_mean("fitted_mse", "n_rows")).alias("train_rmse"),
        avg("rmse").alias("cv_rmse"),
        avg("mae").alias("cv_mae"),
    )
    rank_window = Window.partitionBy("target_name").orderBy("cv_rmse", "place")
    return model_metrics.withColumn("model_rank", row_number().over(rank_window)).drop(
        "place"
    )


def _fold_error_exprs(
    target: str, features: Sequence[str], folds: Mapping[str, Folds]
) -> Iterator[Column]:
    """Yield one struct expression per estimator that aggregates a fold's in-sample and out-of-fold errors."""
    estimators = {
        "mean": (folds[target].using([]), LinearModel.fit),
        "revenue_ratio": (folds[target].using(["known_revenue"]), _fit_ratio),
        "linear": (folds[target].using(features), LinearModel.fit),
        "log_linear": (
            folds[f"log_{target}"].using(log_column_names(features)),
            LinearModel.fit,
        ),
    }
    for index, (name, (fold_stats, fit_fn)) in enumerate(estimators.items()):
        predictions = fold_stats.final_model(
            fit_fn
        ).prediction(), predict_by_model_index(fold_stats.models(fit_fn))
        train_pred, oof_pred = (
            map(expm1, predictions) if name == "log_linear" else predictions
        )
        yield struct(
            lit(target).alias("target_name"),
            lit(name).alias("model_name"),
            lit(index).alias("place"),
            count(target).alias("n_rows"),
            mean_squared_error(target, train_pred).alias("fitted_mse"),
            root_mean_squared_error(target, oof_pred).alias("rmse"),
            mean_absolute_error(target, oof_pred).alias("mae"),
        )


def _fit_ratio(moments: Moments, features: Sequence[str]) -> LinearModel:
    """Fit a ratio estimator: a linear model with zero intercept and slope ``sum(target) / sum(feature)``."""
    feature_mean, target_mean = moments.mean
    slope = target_mean / feature_mean if feature_mean else 0.0
    return LinearModel.with_coefficients(moments, features, slope * moments.scale[:-1])
