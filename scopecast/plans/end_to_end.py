"""Restartable end-to-end pipeline from the five input files to a validated submission."""

import logging
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from scopecast import __version__
from scopecast.features.saved import FEATURES, load_or_build_features
from scopecast.models.emissions import EmissionsModel
from scopecast.operators.joins import join_features
from scopecast.plans.baseline import (
    FOLD_SCORES,
    MODEL,
    SUBMISSION,
    fit_and_save,
    cross_validate_and_save,
    compute_fold_stats,
)
from scopecast.schema import ENTITY_ID, PREDICTIONS
from scopecast.sources.inputs import Inputs
from scopecast.sources.storage import resolve_output_dir
from scopecast.sources.submission import (
    read_submission,
    require_complete,
    write_submission,
)
from scopecast.sources.versions import (
    get_latest_metadata,
    get_latest_version,
    save_table,
)

logger = logging.getLogger(__name__)

UNSCORED = "unscored"


def emissions_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiline: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Run the baseline pipeline on CSV or Parquet inputs, and return the validated submission read from storage.

    The stages write ``features``, ``fold_scores``, ``model``, ``submission`` and ``unscored`` to the output
    directory. Each records lineage metadata, so a restart skips stages that are complete and
    up to date. ``multiline`` allows line breaks inside quoted CSV fields.
    """
    output_path = resolve_output_dir(spark, output_dir)
    inputs = Inputs.from_folder(spark, data_dir, multiline)
    saved_features = load_or_build_features(
        spark, data_dir, output_path, multiline=multiline
    )
    lineage = [
        __version__,
        get_latest_version(spark, f"{output_path}/{FEATURES}").number,
        single_file,
    ]

    def should_run(stage: str) -> bool:
        is_stale = (
            get_latest_metadata(spark, f"{output_path}/{stage}").get("made_from")
            != lineage
        )
        logger.info("%s: %s", stage, "running" if is_stale else "up to date")
        return is_stale

    # Compute fold statistics lazily and cache them, so validation and the final fit share at most one table scan.
    get_fold_stats = cache(lambda: compute_fold_stats(saved_features))
    if should_run(FOLD_SCORES):
        cross_validate_and_save(
            saved_features,
            f"{output_path}/{FOLD_SCORES}",
            folds=get_fold_stats(),
            made_from=lineage,
        )
    if should_run(MODEL):
        fit_and_save(
            saved_features,
            f"{output_path}/{MODEL}",
            folds=get_fold_stats(),
            made_from=lineage,
        )
    if should_run(SUBMISSION):
        predictions = EmissionsModel.load(spark, f"{output_path}/{MODEL}").predict(
            saved_features.holdout, ENTITY_ID
        )
        require_complete(predictions, saved_features.holdout)
        write_submission(
            predictions, f"{output_path}/{SUBMISSION}", single_file, made_from=lineage
        )
    submission = read_submission(spark, f"{output_path}/{SUBMISSION}")
    if should_run(UNSCORED):
        unscored_df = save_table(
            _find_unscored_companies(inputs.holdout, submission),
            f"{output_path}/{UNSCORED}",
            made_from=lineage,
        )
        logger.info(
            "%d holdout companies have no prediction; %s/%s lists them",
            unscored_df.count(),
            output_path,
            UNSCORED,
        )
    return submission


def _find_unscored_companies(holdout: DataFrame, submission: DataFrame) -> DataFrame:
    """Return the holdout companies that are missing a prediction, with a reason code."""
    has_null_prediction = " OR ".join(
        f"{name} IS NULL" for name in PREDICTIONS.values()
    )
    reason = when(col("row_index").isNull(), "no_sector").otherwise("null_prediction")
    return (
        join_features(holdout.select(ENTITY_ID), submission, ENTITY_ID)
        .filter(has_null_prediction)
        .select(ENTITY_ID, reason.alias("reason"))
    )
