"""Jobs that estimate a company's emissions from the most similar reporting companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expm1, expr, lit, min_by, struct, when

from scopecast.features.baseline import build_features
from scopecast.features.intensity import emission_intensity
from scopecast.features.sectors import (
    LEVEL,
    LEVELS,
    SECTOR,
    dominant_sectors,
    main_sector,
)
from scopecast.features.sizes import to_log_scale
from scopecast.functions.values import non_negative, positive_or_null
from scopecast.models.grouped import fit_groups, group_prediction
from scopecast.models.linear import LinearModel, predict_target
from scopecast.models.moments import collect_summaries, merge_summaries, summarize
from scopecast.operators.columns import drop_null_rows, stack
from scopecast.operators.joins import join_features, join_lookup
from scopecast.operators.neighbours import find_nearest_neighbours
from scopecast.operators.ranking import exact_median
from scopecast.operators.statistics import collect_summary_stats, standardize
from scopecast.schema import COMPANY_KEY, COMPANY_SET, ENTITY_ID, TARGETS
from scopecast.session import materialize
from scopecast.sources.inputs import Inputs

# Peer group levels from most to least specific, with SQL expressions for their sector and country grouping keys.
PEER_LEVELS = (
    ("sector_2_country", "sector_2", "country_code"),
    ("sector_2", "sector_2", "'any'"),
    ("sector_1", "sector_1", "'any'"),
    ("all", "'any'", "'any'"),
)
MIN_PEERS = 10
SECTOR_MODEL_FEATURES = ("revenue", "environmental_score")
MIN_SECTOR_ROWS = 30
N_NEAREST = 10


def peer_median_estimates(
    spark: SparkSession, data_dir: str, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Estimate holdout emissions as revenue times the median intensity of the most specific group with enough peers."""
    inputs = Inputs.from_folder(spark, data_dir)
    sectors_df = (
        dominant_sectors(inputs.positive_shares)
        .groupBy(ENTITY_ID)
        .agg(
            *[
                F.max(when(col(LEVEL) == level, col(SECTOR))).alias(f"sector_{level}")
                for level in LEVELS
            ]
        )
    )
    intensities_df = inputs.companies.select(
        *COMPANY_KEY,
        "country_code",
        "revenue",
        *[emission_intensity(target).alias(target) for target in TARGETS],
    )
    companies_df = materialize(join_features(intensities_df, sectors_df, ENTITY_ID))
    group_keys = ["target_name", "closeness", "sector", "country"]
    medians_df = exact_median(
        _assign_peer_groups(companies_df.filter(col(COMPANY_SET) == "train")),
        "intensity",
        group_keys,
    )

    candidates_df = join_lookup(
        _assign_peer_groups(companies_df.filter(col(COMPANY_SET) == "holdout")),
        medians_df,
        group_keys,
    )
    is_eligible = (col("n_values") >= min_peers) | (col("peer_level") == "all")
    candidate = struct(
        "peer_level",
        coalesce("n_values", lit(0)).alias("n_peers"),
        col("median").alias("median_intensity"),
        (positive_or_null("revenue") * col("median")).alias("estimate"),
    )
    best_match_df = (
        candidates_df.filter(is_eligible)
        .groupBy("target_name", ENTITY_ID)
        .agg(min_by(candidate, "closeness").alias("offer"))
    )
    return best_match_df.select("target_name", ENTITY_ID, "offer.*")


def per_sector_models(
    spark: SparkSession, data_dir: str, min_rows: int = MIN_SECTOR_ROWS
) -> DataFrame:
    """Predict with a small log model per level-2 sector, falling back to a pooled model if it has too few rows."""
    inputs = Inputs.from_folder(spark, data_dir)
    features = SECTOR_MODEL_FEATURES
    log_scaled_df = to_log_scale(
        inputs.companies.select(*COMPANY_KEY, *features, *TARGETS)
    )
    companies_df = materialize(
        join_features(log_scaled_df, main_sector(inputs.positive_shares, 2), ENTITY_ID)
    )
    moments_df = materialize(
        summarize(
            companies_df.filter(col(COMPANY_SET) == "train"),
            features,
            TARGETS,
            by=[SECTOR],
        )
    )
    pooled_models = {
        target: LinearModel.fit(moments, features)
        for (target,), moments in collect_summaries(merge_summaries(moments_df)).items()
    }
    fallback_cols = {
        target: {
            "pooled_n_fit": lit(
                pooled_models[target].n_fit if target in pooled_models else 0
            ).cast("bigint"),
            "pooled_value": predict_target(pooled_models, target),
        }
        for target in TARGETS
    }
    holdout_df = companies_df.filter(col(COMPANY_SET) == "holdout")
    long_df = stack(
        holdout_df, [ENTITY_ID, SECTOR, *features], "target_name", fallback_cols
    )
    return join_lookup(
        long_df,
        fit_groups(moments_df, SECTOR, features, min_rows),
        [SECTOR, "target_name"],
    ).select(
        "target_name",
        ENTITY_ID,
        SECTOR,
        col("n_fit").isNotNull().alias("own_model"),
        coalesce("n_fit", "pooled_n_fit").alias("n_fit"),
        expm1(coalesce(group_prediction(features), "pooled_value")).alias("predicted"),
    )


def nearest_reporting_peers(
    spark: SparkSession, data_dir: str, count: int = N_NEAREST
) -> DataFrame:
    """Return each holdout company's nearest neighbours among the reporting companies, with their emissions.

    Runs an exact search using Euclidean distance over the selected features. Revenue is log-transformed and all
    features are standardized using the reporting companies' statistics.
    """
    tables = build_features(Inputs.from_folder(spark, data_dir))
    features = tables.spec.selected
    emission_cols = {
        "peer_scope_1": non_negative("target_scope_1"),
        "peer_scope_2": non_negative("target_scope_2"),
    }
    peers_df = drop_null_rows(
        to_log_scale(tables.train.withColumns(emission_cols)),
        [*features, *emission_cols],
    )
    queries_df = drop_null_rows(to_log_scale(tables.holdout), features)
    stats = collect_summary_stats(peers_df, features)
    return find_nearest_neighbours(
        standardize(queries_df, stats),
        standardize(peers_df, stats),
        ENTITY_ID,
        features,
        count,
        list(emission_cols),
    )


def _assign_peer_groups(companies_df: DataFrame) -> DataFrame:
    """Return one row per company, target and peer group, excluding groups with a null sector or country key."""
    levels = {
        rank: {
            "peer_level": lit(name),
            "sector": expr(sector),
            "country": expr(country),
        }
        for rank, (name, sector, country) in enumerate(PEER_LEVELS)
    }
    long_df = stack(companies_df, [ENTITY_ID, "revenue", *TARGETS], "closeness", levels)
    memberships_df = drop_null_rows(long_df, ["sector", "country"])
    id_cols = [name for name in memberships_df.columns if name not in TARGETS]
    return stack(
        memberships_df,
        id_cols,
        "target_name",
        {target: {"intensity": col(target)} for target in TARGETS},
    )
