"""Streaming jobs that score new companies and refit the model incrementally.

The child tables rarely change, so their aggregates are saved and reused across batches and runs until they do.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scopecast.features.baseline import add_features, build_features
from scopecast.features.saved import load_or_build_child_sums
from scopecast.features.sizes import to_log_scale
from scopecast.features.spec import HAS_SECTORS, FeatureSpec
from scopecast.models.emissions import EmissionsModel
from scopecast.models.linear import LinearModel, coefficient_table
from scopecast.models.moments import Moments, target_moments
from scopecast.operators.columns import normalize_missing_values
from scopecast.operators.joins import LookupTable
from scopecast.operators.small import create_small_df
from scopecast.schema import ENTITY_ID, HOLDOUT, TARGETS, TRAIN
from scopecast.session import materialize
from scopecast.sources.inputs import Inputs, stream_table
from scopecast.sources.storage import resolve_output_dir
from scopecast.sources.versions import VersionedTable, get_latest_metadata
from scopecast.streaming.runner import append_idempotent, run_available_now


def stream_score_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict emissions for companies as they arrive, using the saved models and the static child tables.

    Models are loaded from ``model`` in the output directory, or fitted first if none exist.
    Companies without sector rows get no prediction and are recorded in ``scoring/without_sectors``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    inputs = Inputs.from_folder(spark, data_dir)
    child_sums = load_or_build_child_sums(spark, data_dir, base_dir)
    model = EmissionsModel.load_or_fit(inputs, f"{base_dir}/model", child_sums)

    def score_batch(companies: DataFrame, batch_id: int) -> None:
        features = _add_features(companies, child_sums, model.spec)
        scored = materialize(model.predict(features, ENTITY_ID, HAS_SECTORS))
        outputs = {
            "predictions": scored.filter(HAS_SECTORS).drop(HAS_SECTORS),
            "without_sectors": scored.filter(~col(HAS_SECTORS)).select(ENTITY_ID),
        }
        append_idempotent(outputs, f"{base_dir}/scoring", batch_id)

    run_available_now(
        stream_table(spark, data_dir, HOLDOUT),
        score_batch,
        f"{base_dir}/scoring/_progress",
    )
    predictions = VersionedTable(spark, f"{base_dir}/scoring/predictions")
    if not predictions.exists():
        return create_small_df(
            spark, [], "entity_id bigint, s1_predictions double, s2_predictions double"
        )
    return predictions.read()


def stream_refit_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refit the log-scale model as new training companies arrive, without rereading earlier ones.

    The feature spec is fixed on the first run. Each committed model stores the moments of all companies so far;
    merging a batch into them gives the same result as a full refit. Returns the coefficients of the
    unstandardized features.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    inputs = Inputs.from_folder(spark, data_dir)
    model_path = f"{base_dir}/running_model"
    child_sums = load_or_build_child_sums(spark, data_dir, base_dir)
    if not get_latest_metadata(spark, model_path):
        unfitted = EmissionsModel(
            build_features(inputs, sums=child_sums).spec, {}, log_scale=True
        )
        unfitted.save(spark, model_path, batch_id=-1, summaries={})
    spec = EmissionsModel.load(spark, model_path).spec

    def refit(companies: DataFrame, batch_id: int) -> None:
        metadata = get_latest_metadata(spark, model_path)
        if batch_id <= metadata["batch_id"]:
            return
        summaries = {
            target: Moments.from_bytes(bytes.fromhex(text))
            for target, text in metadata["summaries"].items()
        }
        train = to_log_scale(
            _add_features(companies, child_sums, spec).filter(HAS_SECTORS)
        )
        for target, batch_moments in target_moments(
            train, spec.selected, TARGETS
        ).items():
            summaries[target] = Moments.merge([summaries.get(target), batch_moments])
        models = {
            target: LinearModel.fit(moments, spec.selected)
            for target, moments in summaries.items()
        }
        serialized = {
            target: moments.to_bytes().hex() for target, moments in summaries.items()
        }
        EmissionsModel(spec, models, log_scale=True).save(
            spark, model_path, batch_id=batch_id, summaries=serialized
        )

    run_available_now(
        stream_table(spark, data_dir, TRAIN), refit, f"{model_path}/_progress"
    )
    return coefficient_table(
        spark, EmissionsModel.load(spark, model_path).models, spec.names.values()
    )


def _add_features(batch: DataFrame, sums: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add features to a batch of companies. For a small batch, ``sums`` is pruned to its keys without a shuffle."""
    batch_keys = LookupTable(batch.select(ENTITY_ID), [ENTITY_ID])
    in_range = sums.filter(
        col(ENTITY_ID).between(
            *batch_keys.table.agg(F.min(ENTITY_ID), F.max(ENTITY_ID)).first()
        )
    )
    return add_features(
        normalize_missing_values(batch), batch_keys.prune(in_range), spec
    )
