"""Standalone jobs for each feature selection, model fitting and validation step.

Several of these jobs use the ``pyspark.ml`` stages in ``models.stages`` and show how to chain them in a pipeline.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, sqrt, stddev_pop

from scopecast.features.baseline import add_features, build_candidates, build_features
from scopecast.features.saved import load_or_build_child_sums, get_modelling_tables
from scopecast.features.spec import HAS_SECTORS
from scopecast.functions.aggregates import mean_squared_error
from scopecast.models.emissions import EmissionsModel
from scopecast.models.linear import fit_models, coefficient_table
from scopecast.models.stages import (
    CategoryEncoder,
    LeastSquares,
    PopulationScaler,
    VarianceSelector,
)
from scopecast.models.validation import (
    FOLD,
    VALIDATION_FOLD,
    summarize_folds,
    with_folds,
)
from scopecast.models.vectors import VECTOR, assemble_features
from scopecast.operators.columns import drop_null_rows
from scopecast.operators.small import create_small_df
from scopecast.operators.statistics import compute_column_variance
from scopecast.plans.baseline import (
    MODEL,
    SUBMISSION,
    unpivot_predictions,
    estimate_emissions,
)
from scopecast.schema import ENTITY_ID, MEASURES, PREDICTIONS, TARGETS
from scopecast.sources.inputs import Inputs
from scopecast.sources.storage import resolve_output_dir
from scopecast.sources.submission import read_submission


def fact_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and population variance of revenue, scores and targets on the training set."""
    return compute_column_variance(
        Inputs.from_folder(spark, data_dir).train, [*MEASURES, *TARGETS]
    )


def selected_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features that pass the variance threshold, in model input order."""
    names = build_features(Inputs.from_folder(spark, data_dir)).spec.names
    return create_small_df(
        spark, enumerate(names.values()), "feature_no int, feature_name string"
    )


def selected_holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a variance selector on the training set and apply it to the holdout set's candidate features."""
    tables = build_candidates(Inputs.from_folder(spark, data_dir))
    selector = VarianceSelector(inputCols=tables.spec.selected).fit(tables.train)
    return selector.transform(tables.holdout.select(ENTITY_ID, *tables.spec.selected))


def scaled_holdout_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize holdout revenue and scores using training set statistics."""
    inputs = Inputs.from_folder(spark, data_dir)
    return (
        PopulationScaler(inputCols=MEASURES)
        .fit(inputs.train)
        .transform(inputs.holdout.select(ENTITY_ID, *MEASURES))
    )


def training_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble the selected features of each complete training row into an array, alongside its ID and labels."""
    tables = get_modelling_tables(spark, data_dir, output_dir)
    features = tables.spec.selected
    assembled_df = assemble_features(
        drop_null_rows(tables.train, features), features, [ENTITY_ID, *TARGETS]
    )
    return assembled_df.withColumn(VECTOR, vector_to_array(VECTOR))


def hashed_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training company its cross-validation fold, which is the same in every job."""
    return with_folds(
        Inputs.from_folder(spark, data_dir).train.select(ENTITY_ID), ENTITY_ID
    )


def direct_emissions_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress Scope 1 on revenue and the four scores by least squares and return the coefficients."""
    models = fit_models(
        Inputs.from_folder(spark, data_dir).train, MEASURES, ["target_scope_1"]
    )
    return coefficient_table(spark, models, MEASURES)


def both_scopes_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress both scopes on the selected features in one pass and return the unstandardized coefficients."""
    tables = get_modelling_tables(spark, data_dir, output_dir)
    return coefficient_table(
        spark,
        fit_models(tables.train, tables.spec.selected, TARGETS),
        tables.spec.names.values(),
    )


def chained_stage_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict holdout Scope 1 with a pipeline whose scaler and regression are fitted on the same rows."""
    tables = get_modelling_tables(spark, data_dir, output_dir)
    pipeline_model = fit_scaled_regression(
        tables.train, tables.spec.selected, "target_scope_1"
    )
    return pipeline_model.transform(tables.holdout).select(ENTITY_ID, "s1_predictions")


def fit_scaled_regression(
    train_df: DataFrame, features: Sequence[str], target: str
) -> PipelineModel:
    """Fit a scaler and regression pipeline on the rows where the target and all features are non-null."""
    regression = LeastSquares(
        inputCols=features, labelCols=[target], outputCols=[PREDICTIONS[target]]
    )
    pipeline = Pipeline(stages=[PopulationScaler(inputCols=features), regression])
    return pipeline.fit(drop_null_rows(train_df, [*features, target]))


def fact_only_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict both scopes for each holdout company using only region, revenue and scores.

    This needs no child tables and is the benchmark for evaluating the sector, activity and goal features.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    encoder = CategoryEncoder(inputCol="region_code").fit(inputs.train)
    features = [*MEASURES, *[category.column for category in encoder.vocabulary()]]
    regression = LeastSquares(
        inputCols=features, labelCols=TARGETS, outputCols=list(PREDICTIONS.values())
    )
    pipeline_model = Pipeline(stages=[encoder, regression]).fit(inputs.train)
    return pipeline_model.transform(inputs.holdout).select(
        ENTITY_ID, *PREDICTIONS.values()
    )


def saved_model_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the raw holdout data with the model saved in the output directory, fitting one first if none exists."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    inputs = Inputs.from_folder(spark, data_dir)
    child_sums = load_or_build_child_sums(spark, data_dir, resolved_dir)
    model = EmissionsModel.load_or_fit(inputs, f"{resolved_dir}/{MODEL}", child_sums)
    holdout_df = add_features(inputs.holdout, child_sums, model.spec)
    return model.predict(holdout_df.filter(HAS_SECTORS), ENTITY_ID)


def written_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the baseline submission file and read it back, including the row index."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    estimate_emissions(spark, data_dir, resolved_dir)
    return read_submission(spark, f"{resolved_dir}/{SUBMISSION}")


def validation_fold_mse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the baseline's mean squared error on the validation fold after fitting on the other folds."""
    tables = get_modelling_tables(spark, data_dir, output_dir)
    train_df = with_folds(tables.train, ENTITY_ID)
    is_held_out = col(FOLD) == VALIDATION_FOLD
    scored_df = EmissionsModel.fit(train_df.filter(~is_held_out), tables.spec).predict(
        train_df.filter(is_held_out), *TARGETS
    )
    mse = mean_squared_error("actual", "predicted")
    return (
        unpivot_predictions(scored_df)
        .groupBy("target_name")
        .agg(count("*").alias("n_scored"), mse.alias("mse"))
    )


def fold_mse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation on the baseline and return the mean squared error per target and fold."""
    tables = get_modelling_tables(spark, data_dir, output_dir)
    folds = summarize_folds(
        with_folds(tables.train, ENTITY_ID), tables.spec.selected, TARGETS
    )
    scores = [(target, *score) for target in folds for score in folds[target].scores()]
    return create_small_df(
        spark, scores, "target_name string, fold int, n_scored bigint, mse double"
    )


def fold_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each fold's RMSE, which is in the same units as the target."""
    return fold_mse(spark, data_dir, output_dir).select(
        "target_name", FOLD, sqrt("mse").alias("rmse")
    )


def rmse_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the unweighted mean and population standard deviation of RMSE across folds for each target."""
    by_target = fold_rmse(spark, data_dir, output_dir).groupBy("target_name")
    return by_target.agg(
        avg("rmse").alias("mean_rmse"), stddev_pop("rmse").alias("std_rmse")
    )
