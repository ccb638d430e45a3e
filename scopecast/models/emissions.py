"""The emissions model: one linear model per scope, saved together with its feature spec."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from scopecast.features.baseline import build_features
from scopecast.features.sizes import to_log_scale
from scopecast.features.spec import FeatureSpec
from scopecast.models.linear import LinearModel, fit_models, predict_target
from scopecast.models.moments import PartialMoments
from scopecast.operators.columns import inverse_log_transform
from scopecast.schema import PREDICTIONS, TARGETS
from scopecast.sources.inputs import Inputs
from scopecast.sources.versions import (
    get_latest_metadata,
    get_latest_version,
    commit_metadata,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EmissionsModel:
    """Fitted models keyed by target. A target with no training rows has no model and gets null predictions."""

    spec: FeatureSpec
    models: Mapping[str, LinearModel]
    log_scale: bool = False

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        spec: FeatureSpec,
        log_scale: bool = False,
        parts: PartialMoments | None = None,
    ) -> "EmissionsModel":
        """Fit both scopes in one pass. ``log_scale`` keeps the largest companies from dominating the fit.

        To skip the scan, pass precomputed summaries of ``train_df``, on the same scale, as ``parts``.
        """
        df = to_log_scale(train_df) if log_scale else train_df
        return cls(spec, fit_models(df, spec.selected, TARGETS, parts=parts), log_scale)

    def predict(
        self, df: DataFrame, *passthrough_cols: str | Column, fill_missing: bool = False
    ) -> DataFrame:
        """Return ``passthrough_cols`` and unclipped predictions for both targets in their original units.

        A company with a null feature gets null predictions unless ``fill_missing`` imputes the training mean.
        """
        input_df = df.select(
            struct(*passthrough_cols).alias("_kept"), *self.spec.selected
        )
        predictions = [
            predict_target(self.models, target, fill_missing).alias(name)
            for target, name in PREDICTIONS.items()
        ]
        if not self.log_scale:
            return input_df.select("_kept.*", *predictions)
        return inverse_log_transform(
            to_log_scale(input_df).select("_kept.*", *predictions),
            list(PREDICTIONS.values()),
        )

    def save(self, spark: SparkSession, path: str, **metadata) -> None:
        """Publish vocabularies, selected features, scaling and coefficients as one JSON document."""
        models = {target: model.to_json() for target, model in self.models.items()}
        commit_metadata(
            spark,
            path,
            spec=self.spec.to_json(),
            models=models,
            log_scale=self.log_scale,
            **metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EmissionsModel":
        """Load the latest saved model. No training data is required."""
        metadata = get_latest_version(spark, path).notes
        models = {
            target: LinearModel.from_json(payload)
            for target, payload in metadata["models"].items()
        }
        return cls(
            FeatureSpec.from_json(metadata["spec"]), models, metadata["log_scale"]
        )

    @classmethod
    def load_or_fit(
        cls, inputs: Inputs, path: str, sums: DataFrame | None = None
    ) -> "EmissionsModel":
        """Load the saved model. If none exists, first fit and save the baseline, using ``sums`` if provided."""
        spark = inputs.sectors.sparkSession
        if not get_latest_metadata(spark, path):
            tables = build_features(inputs, sums=sums)
            cls.fit(tables.train, tables.spec).save(spark, path)
        return cls.load(spark, path)


def report_excluded_rows(n_train: int, n_used: Mapping[str, int]) -> dict[str, int]:
    """Log and return, per target, the number of training rows excluded because of a null target or feature."""
    excluded_counts = {target: n_train - n_used.get(target, 0) for target in TARGETS}
    for target, count in excluded_counts.items():
        logger.info(
            "%s: %d of %d train rows were left out for nulls", target, count, n_train
        )
    return excluded_counts
