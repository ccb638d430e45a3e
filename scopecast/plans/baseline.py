"""Baseline jobs: build feature tables, cross-validate a linear model per scope, and predict on the holdout set."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, sqrt, try_divide, var_pop, when

from scopecast.features.baseline import build_features
from scopecast.features.saved import (
    SavedFeatures,
    load_or_build_features,
    load_features,
    get_modelling_tables,
    publish_features,
)
from scopecast.features.spec import HAS_SECTORS
from scopecast.functions.aggregates import (
    mean_absolute_error,
    mean_squared_error,
    varies,
)
from scopecast.functions.hashing import N_FOLDS, SEED
from scopecast.functions.sql_text import balanced_sum_sql
from scopecast.models.emissions import EmissionsModel, report_excluded_rows
from scopecast.models.validation import (
    FOLD,
    Folds,
    rmse_mean_and_std,
    predict_out_of_fold,
    summarize_folds,
    with_folds,
)
from scopecast.operators.columns import stack, unpivot_features
from scopecast.operators.selection import VARIANCE_THRESHOLD
from scopecast.operators.small import create_small_df
from scopecast.schema import COMPANY_SET, ENTITY_ID, PREDICTIONS, TARGETS
from scopecast.session import materialize
from scopecast.sources.inputs import Inputs
from scopecast.sources.storage import resolve_output_dir
from scopecast.sources.submission import require_complete, write_submission
from scopecast.sources.versions import save_rows

# Subdirectories of the output directory.
FOLD_SCORES = "fold_scores"
MODEL = "model"
# Jobs that score raw companies can only build baseline features, so models using other features are saved separately.
EXTENDED_MODEL = "extended_model"
SUBMISSION = "submission"


def build_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = VARIANCE_THRESHOLD,
) -> DataFrame:
    """Build and save the train and holdout feature tables from the five inputs.

    Regions are one-hot encoded; sector shares, activity adjustments and goal commitments are summed per company.
    Companies without sector rows are dropped, as are features with low variance in the training set. The
    tables are saved in wide format and returned in long format, so the output schema does not depend on the data;
    ``column_no`` is the column's position in the saved table.
    """
    saved_features = publish_features(
        spark, data_dir, resolve_output_dir(spark, output_dir), threshold
    )

    def unpivot_table(company_set: str, df: DataFrame) -> DataFrame:
        names = {column: column for column in df.columns} | saved_features.spec.names
        return (
            unpivot_features(df, [ENTITY_ID], names)
            .filter(col("feature_name") != ENTITY_ID)
            .select(lit(company_set), "*")
        )

    long_df = unpivot_table("train", saved_features.train).union(
        unpivot_table("holdout", saved_features.holdout)
    )
    return long_df.toDF(
        COMPANY_SET, ENTITY_ID, "column_name", "column_no", "cell_value"
    )


def validate_baseline_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float | None = None,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    features_path: str | None = None,
) -> DataFrame:
    """Cross-validate the linear model and return each scope's fold RMSEs with their mean and standard deviation.

    Reads the train table from the output directory, building it first only if it is missing, its inputs
    have changed or a different ``threshold`` is requested. Set ``features_path`` to use other saved tables as is.
    """
    output_path = resolve_output_dir(spark, output_dir)
    saved_features = _get_saved_features(
        spark, data_dir, output_path, threshold, features_path
    )
    return cross_validate_and_save(
        saved_features, f"{output_path}/{FOLD_SCORES}", n_folds, seed
    )


def estimate_emissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float | None = None,
    features_path: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Predict Scope 1 and Scope 2 for the holdout companies with the linear model, and write the submission.

    Feature tables are resolved as in ``validate_baseline_model``. Companies without sector rows are excluded, and
    those with a missing feature get null predictions. Predictions are not clipped and may be negative.
    """
    output_path = resolve_output_dir(spark, output_dir)
    saved_features = _get_saved_features(
        spark, data_dir, output_path, threshold, features_path
    )
    is_baseline = (
        set(saved_features.spec.selected) <= saved_features.spec.candidates.keys()
    )
    model = fit_and_save(
        saved_features, f"{output_path}/{MODEL if is_baseline else EXTENDED_MODEL}"
    )
    predictions = model.predict(saved_features.holdout, ENTITY_ID)
    write_submission(predictions, f"{output_path}/{SUBMISSION}", single_file)
    return predictions


def estimate_every_holdout_company(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write a baseline submission for all holdout companies, including those with missing sectors or features.

    Missing sector shares are imputed with zero, and missing features with their training mean. ``sectors_missing``
    and ``n_filled`` identify the predictions that rely on imputed values.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    tables = build_features(inputs)
    sectors_missing = (~col(HAS_SECTORS)).alias("sectors_missing")
    n_filled = expr(
        balanced_sum_sql(
            [f"CAST({name} IS NULL AS INT)" for name in tables.spec.selected]
        )
    ).alias("n_filled")
    model = EmissionsModel.fit(tables.train, tables.spec)
    predictions = materialize(
        model.predict(
            tables.whole_holdout,
            ENTITY_ID,
            sectors_missing,
            n_filled,
            fill_missing=True,
        )
    )
    require_complete(predictions, inputs.holdout)
    write_submission(
        predictions,
        f"{resolve_output_dir(spark, output_dir)}/{SUBMISSION}",
        single_file,
    )
    return predictions.select(
        ENTITY_ID, *PREDICTIONS.values(), "sectors_missing", "n_filled"
    )


def training_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training metrics for the final models and the number of companies excluded from training."""
    inputs = Inputs.from_folder(spark, data_dir)
    tables = build_features(inputs)
    predictions = EmissionsModel.fit(tables.train, tables.spec).predict(
        tables.train, *TARGETS
    )
    mse = mean_squared_error("actual", "predicted")
    return (
        unpivot_predictions(predictions)
        .groupBy("target_name")
        .agg(
            lit(len(tables.spec.selected)).alias("n_features"),
            count("*").alias("n_fit"),
            (inputs.train.count() - count("*")).alias("n_left_out"),
            sqrt(mse).alias("rmse"),
            mean_absolute_error("actual", "predicted").alias("mae"),
            when(varies("actual"), 1 - try_divide(mse, var_pop("actual"))).alias("r2"),
        )
    )


def baseline_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the models, then reload them and return their scaling parameters and standardized coefficients."""
    tables = get_modelling_tables(spark, data_dir, output_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/{MODEL}"
    EmissionsModel.fit(tables.train, tables.spec).save(spark, path)
    loaded_model = EmissionsModel.load(spark, path)
    terms = []
    for target, model in loaded_model.models.items():
        terms.append((target, "intercept", model.n_fit, None, None, model.intercept))
        for name, *params in zip(
            loaded_model.spec.names.values(),
            model.mean,
            model.scale,
            model.coefficients,
            strict=True,
        ):
            terms.append((target, name, model.n_fit, *params))
    numeric_fields = (
        "n_fit bigint, feature_mean double, feature_scale double, coefficient double"
    )
    return create_small_df(
        spark, terms, f"target_name string, term string, {numeric_fields}"
    )


def out_of_fold_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold predictions for each train company, for error analysis and blending."""
    tables = get_modelling_tables(spark, data_dir, output_dir)
    train = with_folds(tables.train, ENTITY_ID)
    features = tables.spec.selected
    predictions = predict_out_of_fold(
        train,
        features,
        TARGETS,
        summarize_folds(train, features, TARGETS),
        [ENTITY_ID, FOLD],
    )
    return predictions.select("target_name", ENTITY_ID, FOLD, "actual", "predicted")


def compute_fold_stats(
    saved_features: SavedFeatures, n_folds: int = N_FOLDS, seed: int = SEED
) -> dict[str, Folds]:
    """Compute the fold statistics needed for cross-validation and fitting in one pass over a saved train table."""
    return summarize_folds(
        with_folds(saved_features.train, ENTITY_ID, n_folds, seed),
        saved_features.spec.selected,
        TARGETS,
    )


def cross_validate_and_save(
    saved_features: SavedFeatures,
    path: str,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    folds: Mapping[str, Folds] | None = None,
    **metadata,
) -> DataFrame:
    """Cross-validate on a saved train table, and save the scores with the number of rows excluded due to nulls.

    ``folds`` is an optional precomputed result of ``compute_fold_stats``; it overrides ``n_folds`` and ``seed``.
    """
    folds = (
        compute_fold_stats(saved_features, n_folds, seed) if folds is None else folds
    )
    return save_scores(
        saved_features.train.sparkSession,
        folds,
        saved_features.n_train,
        path,
        **metadata,
    )


def save_scores(
    spark: SparkSession, folds: Mapping[str, Folds], n_train: int, path: str, **metadata
) -> DataFrame:
    """Save each target's fold scores, recording how many of the ``n_train`` rows were excluded due to nulls."""
    rows = []
    for target, target_folds in folds.items():
        scores = target_folds.scores()
        rows += [
            (target, score.fold, score.n_scored, score.rmse, *rmse_mean_and_std(scores))
            for score in scores
        ]
    schema = "target_name string, fold int, n_scored bigint, rmse double, mean_rmse double, std_rmse double"
    excluded_counts = report_excluded_rows(
        n_train, {target: folds[target].whole.n_rows for target in folds}
    )
    return save_rows(spark, rows, schema, path, left_out=excluded_counts, **metadata)


def fit_and_save(
    saved_features: SavedFeatures,
    path: str,
    folds: Mapping[str, Folds] | None = None,
    **metadata,
) -> EmissionsModel:
    """Fit on a saved train table, and save the model with the number of rows excluded due to nulls.

    Pass the result of ``compute_fold_stats`` as ``folds`` to avoid scanning the table again.
    """
    fold_moments = (
        None
        if folds is None
        else {target: folds[target].held_out.values() for target in folds}
    )
    fitted_model = EmissionsModel.fit(
        saved_features.train, saved_features.spec, parts=fold_moments
    )
    excluded_counts = report_excluded_rows(
        saved_features.n_train,
        {target: model.n_fit for target, model in fitted_model.models.items()},
    )
    fitted_model.save(
        saved_features.train.sparkSession, path, left_out=excluded_counts, **metadata
    )
    return fitted_model


def unpivot_predictions(predictions: DataFrame) -> DataFrame:
    """Unpivot each row into one (actual, predicted) row per target, dropping rows where either value is missing."""
    cols_by_target = {
        target: {"actual": col(target), "predicted": col(name)}
        for target, name in PREDICTIONS.items()
    }
    return stack(predictions, [], "target_name", cols_by_target).dropna()


def _get_saved_features(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    threshold: float | None,
    path: str | None,
) -> SavedFeatures:
    return (
        load_features(spark, path)
        if path
        else load_or_build_features(spark, data_dir, output_path, threshold)
    )
