"""Reports on the emissions that companies have disclosed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    inline,
    lit,
    row_number,
    try_divide,
    when,
)

from scopecast.features.intensity import (
    emission_intensity,
    log_emission_intensity,
    sector_intensities,
)
from scopecast.features.sectors import (
    SECTOR,
    WEIGHT,
    main_sector,
    sector_mixes,
    sector_weights,
)
from scopecast.functions.values import non_negative, round_for_comparison
from scopecast.models.moments import target_moments
from scopecast.models.solvers import fit_nonnegative
from scopecast.operators.columns import stack
from scopecast.operators.joins import join_features, join_lookup
from scopecast.operators.ranking import middle_ranks, rank_rows
from scopecast.operators.small import collect_bounded, create_small_df
from scopecast.schema import ENTITY_ID, TARGETS
from scopecast.session import materialize
from scopecast.sources.inputs import Inputs

N_TOP_EMITTERS = 10
# An intensity above or below its sector's median by more than this factor suggests a unit error.
UNIT_ERROR_FACTOR = 100


def sector_carbon_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate reported emissions and revenue to sectors, and compute each sector's emissions per unit of revenue."""
    inputs = Inputs.from_folder(spark, data_dir)
    return sector_intensities(inputs.train, inputs.positive_shares)


def top_emitters_per_sector(
    spark: SparkSession, data_dir: str, count: int = N_TOP_EMITTERS
) -> DataFrame:
    """Return the top reporting emitters in each level-1 sector, with their share of the sector's emissions."""
    inputs = Inputs.from_folder(spark, data_dir)
    weights = sector_weights(inputs.positive_shares, [1])
    joined_df = join_features(
        weights, _compute_operational_emissions(inputs.train), ENTITY_ID, "inner"
    )
    allocations = materialize(
        joined_df.selectExpr(
            SECTOR, ENTITY_ID, f"{WEIGHT} * emissions AS allocated_emissions"
        )
    )
    sector_totals = allocations.groupBy(SECTOR).agg(
        F.sum("allocated_emissions").alias("sector_total")
    )
    # Spark applies the row number filter in each task before the shuffle, so large sectors do not cause skew.
    rank_window = Window.partitionBy(SECTOR).orderBy(
        round_for_comparison("allocated_emissions", 6).desc(), ENTITY_ID
    )
    ranked_df = allocations.withColumn("emitter_no", row_number().over(rank_window))
    top_emitters = ranked_df.filter(col("emitter_no") <= count)
    return top_emitters.join(sector_totals, SECTOR).select(
        col(SECTOR).alias("nace_level_1_code"),
        "emitter_no",
        ENTITY_ID,
        "allocated_emissions",
        try_divide("allocated_emissions", "sector_total").alias("sector_fraction"),
    )


def sector_intensity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reporting companies by emission intensity within their main sector, and flag likely unit errors."""
    inputs = Inputs.from_folder(spark, data_dir)
    reporting_companies = _compute_operational_emissions(inputs.train).filter(
        col("revenue") > 0
    )
    intensities = reporting_companies.select(
        ENTITY_ID, (col("emissions") / col("revenue")).alias("intensity")
    )
    joined_df = materialize(
        join_features(
            intensities, main_sector(inputs.positive_shares, 1), ENTITY_ID, "inner"
        )
    )
    ranked_df = rank_rows(joined_df, "intensity", ENTITY_ID, [SECTOR])
    is_median_row = (col("position") + 1).between(*middle_ranks(col("group_size")))
    medians = (
        ranked_df.filter(is_median_row)
        .groupBy(SECTOR)
        .agg(avg("intensity").alias("sector_median"))
    )
    median = col("sector_median")
    return join_lookup(ranked_df, medians, [SECTOR]).select(
        ENTITY_ID,
        SECTOR,
        "intensity",
        col("group_size").alias("n_peers"),
        col("rank").alias("intensity_rank"),
        median,
        (
            ~col("intensity").between(
                median / UNIT_ERROR_FACTOR, median * UNIT_ERROR_FACTOR
            )
        ).alias("is_suspect"),
    )


def activity_goal_emission_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how activities and goal commitments, or their absence, are associated with emission intensity.

    Compares the mean log intensity of companies with and without each tag. Statistics for the latter are derived
    by subtracting from the overall totals, which avoids a cross join of companies and tags.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    log_intensities = inputs.train.select(
        ENTITY_ID, *[log_emission_intensity(target).alias(target) for target in TARGETS]
    )
    tagged_df = _join_child_codes(
        log_intensities, inputs.activities, "activity_code", "activity", "activities"
    ).union(_join_child_codes(log_intensities, inputs.goals, "sdg_id", "goal", "goals"))
    tag_stats = _count_and_sum(tagged_df, ["tag_kind", "tag_code"], "with")
    n_without = col("n_all") - col("n_with")
    return join_lookup(
        tag_stats.filter(col("n_with") > 0),
        _count_and_sum(log_intensities, [], "all"),
        ["target_name"],
    ).select(
        "target_name",
        "tag_kind",
        "tag_code",
        "n_with",
        try_divide("sum_with", "n_with").alias("mean_with"),
        n_without.alias("n_without"),
        try_divide(col("sum_all") - col("sum_with"), n_without).alias("mean_without"),
    )


def nonnegative_sector_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate level-2 sector emission factors from company sector mixes using non-negative least squares.

    ``objective`` is the residual squared error divided by the squared error with all factors set to zero.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    mixes, sector_codes = sector_mixes(inputs.sectors, level=2)
    intensities = inputs.train.select(
        ENTITY_ID, *[emission_intensity(target).alias(target) for target in TARGETS]
    )
    joined_df = materialize(join_features(intensities, mixes, ENTITY_ID, "inner"))
    exploded_df = joined_df.select(*TARGETS, inline("mix"))
    counts = exploded_df.groupBy("position").agg(
        *[F.count(target).alias(target) for target in TARGETS]
    )
    sector_counts = collect_bounded(counts, len(sector_codes), "sectors")
    results = []
    for target, moments in target_moments(
        joined_df, [], TARGETS, {"mix": len(sector_codes)}
    ).items():
        factors, objective = fit_nonnegative(moments)
        for row in sector_counts:
            if row[target]:
                results.append(
                    (
                        target,
                        sector_codes[row.position],
                        row[target],
                        factors[row.position],
                        objective,
                    )
                )
    schema = "target_name string, nace_level_2_code string, n_companies bigint, factor double, objective double"
    return create_small_df(spark, results, schema)


def _compute_operational_emissions(train: DataFrame) -> DataFrame:
    """Return revenue and total ``emissions`` for companies that report non-negative values for both scopes."""
    emissions = sum(non_negative(target) for target in TARGETS)
    return train.select(ENTITY_ID, "revenue", emissions.alias("emissions")).filter(
        col("emissions").isNotNull()
    )


def _join_child_codes(
    df: DataFrame, child_df: DataFrame, code_col: str, kind: str, absent_code: str
) -> DataFrame:
    """Tag each company's targets with its distinct codes in ``child_df``, or ``absent_code`` if it is unmatched."""
    codes = child_df.select(
        ENTITY_ID, lit(kind).alias("kind"), col(code_col).cast("string").alias("code")
    ).distinct()
    tag_kind = coalesce("kind", lit("absent")).alias("tag_kind")
    tag_code = (
        when(col("kind").isNull(), absent_code).otherwise(col("code")).alias("tag_code")
    )
    tagged_df = df.join(codes.hint("merge"), ENTITY_ID, "left").select(
        tag_kind, tag_code, *TARGETS
    )
    return tagged_df.filter(col("tag_code").isNotNull())


def _count_and_sum(df: DataFrame, group_by: list[str], suffix: str) -> DataFrame:
    """Count and sum the non-null values per group and target, as ``n_<suffix>`` and ``sum_<suffix>``."""
    long_df = stack(
        df,
        group_by,
        "target_name",
        {target: {"value": col(target)} for target in TARGETS},
    )
    return long_df.groupBy("target_name", *group_by).agg(
        F.count("value").alias(f"n_{suffix}"), F.sum("value").alias(f"sum_{suffix}")
    )
