"""Jobs that derive company features from the values reported by sector and country peers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.features.extended import EXTENDED_FEATURES
from scopecast.features.intensity import (
    country_encodings,
    expected_intensities,
    out_of_fold_intensities,
    peer_score,
    sector_exposures,
    sector_scores,
)
from scopecast.features.saved import publish_extended_features
from scopecast.features.sectors import SECTOR
from scopecast.functions.aggregates import non_null_weight_sum
from scopecast.operators.joins import join_lookup
from scopecast.schema import COMPANY_KEY
from scopecast.sources.inputs import Inputs
from scopecast.sources.storage import resolve_output_dir


def share_weighted_peer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean environmental score of each company's level-2 sectors, weighted by its revenue shares."""
    inputs = Inputs.from_folder(spark, data_dir)
    exposures_df = sector_exposures(inputs.companies, inputs.positive_shares)
    return (
        join_lookup(exposures_df, sector_scores(exposures_df), [SECTOR])
        .groupBy(*COMPANY_KEY)
        .agg(
            peer_score(),
            non_null_weight_sum("sector_score", "revenue_share").alias("weight_total"),
        )
    )


def out_of_fold_intensity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's expected carbon intensity from its sector mix, out of fold to avoid target leakage."""
    inputs = Inputs.from_folder(spark, data_dir)
    exposures_df = sector_exposures(inputs.companies, inputs.positive_shares)
    intensities_df = join_lookup(
        exposures_df, out_of_fold_intensities(exposures_df), [SECTOR, "fold"]
    )
    return intensities_df.groupBy(*COMPANY_KEY).agg(*expected_intensities())


def country_intensity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each company's country by out-of-fold emission intensity, a proxy for power grid and regulation."""
    return country_encodings(Inputs.from_folder(spark, data_dir).companies)


def extended_company_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine and save the size, sector, activity, goal and intensity features, retaining every company."""
    features_df = publish_extended_features(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )
    return features_df.select(*COMPANY_KEY, *EXTENDED_FEATURES)
