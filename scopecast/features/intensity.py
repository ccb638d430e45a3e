"""Peer-group features: scores and emission intensities for a company's sectors and country.

Intensities are derived from the targets. To prevent target leakage, each training company's intensity features
are computed out of fold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, log, try_divide, when

from scopecast.features.sectors import LEVEL, SECTOR, WEIGHT, sector_weights
from scopecast.functions.aggregates import weighted_mean
from scopecast.functions.hashing import hash_fold
from scopecast.functions.values import positive_or_null
from scopecast.operators.aggregation import (
    NO_FOLD,
    compute_out_of_fold_sums,
    weighted_average,
)
from scopecast.operators.columns import stack
from scopecast.operators.joins import join_features, join_lookup
from scopecast.schema import COMPANY_KEY, COMPANY_SET, ENTITY_ID, SCOPE_PREFIX, TARGETS
from scopecast.session import materialize

# Smoothing strength: each country's mean is shrunk towards the global mean by this many pseudo-observations.
COUNTRY_PRIOR_WEIGHT = 20


def has_valid_intensity(target: str) -> Column:
    """Check that revenue is positive and reported emissions are non-negative."""
    return (col("revenue") > 0) & (col(target) >= 0)


def emission_intensity(target: str) -> Column:
    """Return emissions per unit of revenue, or null if either value is invalid."""
    return when(has_valid_intensity(target), col(target) / col("revenue"))


def log_emission_intensity(target: str) -> Column:
    """Return the log of emissions per unit of revenue, or null unless both are positive."""
    return log(positive_or_null(target) / positive_or_null("revenue"))


def with_training_fold(companies: DataFrame) -> DataFrame:
    """Add a ``fold`` column: hash-based for training companies and ``NO_FOLD`` otherwise."""
    return companies.withColumn(
        "fold",
        when(col(COMPANY_SET) == "train", hash_fold(ENTITY_ID)).otherwise(NO_FOLD),
    )


def sector_intensities(train_df: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute weighted revenue and emission totals, and their ratio, per target, level and sector."""
    joined = join_features(
        sector_weights(sectors),
        train_df.select(ENTITY_ID, "revenue", *TARGETS),
        ENTITY_ID,
        "inner",
    )
    allocated = stack(
        joined,
        [LEVEL, SECTOR],
        "target_name",
        {target: _weighted_allocation(target) for target in TARGETS},
    )
    return (
        allocated.filter(col("revenue").isNotNull())
        .groupBy("target_name", LEVEL, SECTOR)
        .agg(
            count("*").alias("n_companies"),
            F.sum("revenue").alias("allocated_revenue"),
            F.sum("emissions").alias("allocated_emissions"),
        )
        .withColumn("intensity", try_divide("allocated_emissions", "allocated_revenue"))
    )


def sector_exposures(companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Materialize one row per company and level-2 sector. Companies without sectors get one row with a null sector."""
    facts = with_training_fold(companies).select(
        *COMPANY_KEY, "fold", "revenue", "environmental_score", *TARGETS
    )
    return materialize(
        facts.join(
            sector_weights(sectors, [2]).drop(LEVEL).hint("merge"), ENTITY_ID, "left"
        )
    )


def sector_scores(exposures: DataFrame) -> DataFrame:
    """Compute ``sector_score``: each sector's mean training-set environmental score, weighted by revenue share."""
    train_df = exposures.filter(col(COMPANY_SET) == "train").withColumnRenamed(
        "environmental_score", "sector_score"
    )
    return weighted_average(train_df, SECTOR, "sector_score", "revenue_share")


def peer_score() -> Column:
    """Average the ``sector_scores`` joined to a company's exposures, weighted by revenue share."""
    return weighted_mean("sector_score", "revenue_share").alias("peer_score")


def out_of_fold_intensities(exposures: DataFrame) -> DataFrame:
    """Compute out-of-fold ``s1_intensity`` and ``s2_intensity`` per sector and fold."""
    allocations = {
        f"{prefix}_{measure}": value
        for target, prefix in SCOPE_PREFIX.items()
        for measure, value in _weighted_allocation(target).items()
    }
    ratios = [
        try_divide(f"{prefix}_emissions", f"{prefix}_revenue").alias(
            f"{prefix}_intensity"
        )
        for prefix in SCOPE_PREFIX.values()
    ]
    return compute_out_of_fold_sums(
        exposures.filter(col(SECTOR).isNotNull()), [SECTOR], allocations
    ).select(SECTOR, "fold", *ratios)


def expected_intensities() -> list[Column]:
    """Average the ``out_of_fold_intensities`` joined to a company's exposures, using its sector weights."""
    intensity_cols = [f"{prefix}_intensity" for prefix in SCOPE_PREFIX.values()]
    return [weighted_mean(name, WEIGHT).alias(name) for name in intensity_cols]


def country_encodings(
    companies: DataFrame, prior_weight: float = COUNTRY_PRIOR_WEIGHT
) -> DataFrame:
    """Target-encode each company's country as smoothed mean log intensity in ``s1_encoding`` and ``s2_encoding``."""
    df = with_training_fold(companies)
    value_exprs = {}
    for target, prefix in SCOPE_PREFIX.items():
        value_exprs[f"{prefix}_sum"] = log_emission_intensity(target)
        value_exprs[f"{prefix}_count"] = (
            log_emission_intensity(target).isNotNull().cast("int")
        )
    country_stats = materialize(
        compute_out_of_fold_sums(df, ["country_code"], value_exprs)
    )
    priors = country_stats.groupBy("fold").agg(
        *[
            try_divide(F.sum(f"{prefix}_sum"), F.sum(f"{prefix}_count")).alias(
                f"{prefix}_prior"
            )
            for prefix in SCOPE_PREFIX.values()
        ]
    )
    df = join_lookup(df.select(*COMPANY_KEY, "country_code", "fold"), priors, ["fold"])
    df = join_lookup(
        df,
        country_stats.filter(col("country_code").isNotNull()),
        ["country_code", "fold"],
    )

    def build_encoding(prefix: str) -> Column:
        prior = col(f"{prefix}_prior")
        smoothed = try_divide(
            col(f"{prefix}_sum") + prior_weight * prior,
            col(f"{prefix}_count") + prior_weight,
        )
        return coalesce(smoothed, prior).alias(f"{prefix}_encoding")

    return df.select(*COMPANY_KEY, *map(build_encoding, SCOPE_PREFIX.values()))


def _weighted_allocation(target: str) -> dict[str, Column]:
    weight = when(has_valid_intensity(target), col(WEIGHT))
    return {"revenue": weight * col("revenue"), "emissions": weight * col(target)}
