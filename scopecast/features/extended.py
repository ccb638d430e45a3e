"""A compact feature table summarizing company size, sector mix, activities, goals and peer intensities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import first, lit, log1p

from scopecast.features.activities import activity_totals
from scopecast.features.intensity import (
    expected_intensities,
    out_of_fold_intensities,
    peer_score,
    sector_exposures,
    sector_scores,
)
from scopecast.features.sectors import SECTOR, herfindahl, main_sector
from scopecast.functions.values import positive_or_null
from scopecast.operators.aggregation import count_rows
from scopecast.operators.joins import join_features, join_lookup
from scopecast.schema import COMPANY_KEY, ENTITY_ID, TARGETS
from scopecast.sources.inputs import Inputs

EXTENDED_FEATURES = (
    "log_revenue",
    "main_sector",
    "herfindahl",
    "peer_score",
    "n_activity_codes",
    "n_goals",
    "has_activities",
    "benefit_total",
    "penalty_total",
    "s1_intensity",
    "s2_intensity",
)


def extended_features(inputs: Inputs) -> DataFrame:
    """Return one row per training or holdout company with ``EXTENDED_FEATURES`` and the targets."""
    exposures = sector_exposures(inputs.companies, inputs.positive_shares)
    with_scores = join_lookup(exposures, sector_scores(exposures), [SECTOR])
    with_intensities = join_lookup(
        with_scores, out_of_fold_intensities(exposures), [SECTOR, "fold"]
    )
    # At most one row per company and sector makes it safe to shuffle first; the joins then reuse this partitioning.
    df = (
        with_intensities.repartition(ENTITY_ID)
        .groupBy(*COMPANY_KEY)
        .agg(
            log1p(positive_or_null(first("revenue"))).alias("log_revenue"),
            herfindahl(),
            peer_score(),
            *expected_intensities(),
            *[first(target).alias(target) for target in TARGETS],
        )
    )
    activities = activity_totals(
        inputs.activities, "n_activity_codes", "benefit_total", "penalty_total"
    )
    df = join_features(
        df, main_sector(inputs.positive_shares, 1, "main_sector"), ENTITY_ID
    )
    df = join_features(
        df, activities.withColumn("has_activities", lit(True)), ENTITY_ID, fill=True
    )
    df = join_features(
        df,
        count_rows(inputs.goals, ENTITY_ID, "n_goal_rows", {"n_goals": "sdg_id"}),
        ENTITY_ID,
        fill=True,
    )
    return df.select(*COMPANY_KEY, *EXTENDED_FEATURES, *TARGETS)
