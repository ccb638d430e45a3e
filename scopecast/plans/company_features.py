"""Jobs that each compute one feature family for the train and holdout companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from scopecast.features.activities import activity_totals, totals_by_type
from scopecast.features.scores import weighted_score
from scopecast.features.spec import (
    GOAL_FAMILY,
    REGION_FAMILY,
    SECTOR_FAMILY,
    FeatureFamily,
)
from scopecast.operators.aggregation import count_rows, group_sum, sum_by_category
from scopecast.operators.encoding import encode_sparse, cross_join_categories
from scopecast.operators.joins import join_features
from scopecast.schema import ADJUSTMENT, COMPANY_KEY, ENTITY_ID
from scopecast.sources.inputs import Inputs


def region_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode train and holdout regions using the train categories, with one row per company and region."""
    inputs = Inputs.from_folder(spark, data_dir)
    long_df = _cross_join_features(
        inputs.companies.select(*COMPANY_KEY, "region_code"),
        REGION_FAMILY,
        inputs.train,
    )
    return long_df.selectExpr(
        *COMPANY_KEY, "feature_name", "feature_no", "region_code <=> category AS is_set"
    )


def country_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode countries in sparse form, returning each company's active indicator, if any."""
    inputs = Inputs.from_folder(spark, data_dir)
    feature_name = when(
        col("feature_no").isNotNull(), concat(lit("country_code_"), "country_code")
    )
    encoded_df = encode_sparse(inputs.companies, "country_code", inputs.train)
    return encoded_df.select(
        *COMPANY_KEY, feature_name.alias("feature_name"), "feature_no", "n_features"
    )


def sector_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue shares for every company and level-1 sector pair, excluding companies without sector rows."""
    inputs = Inputs.from_folder(spark, data_dir)
    shares = sum_by_category(
        inputs.sectors, ENTITY_ID, SECTOR_FAMILY.source, "revenue_pct"
    )
    companies = join_features(
        inputs.companies.select(*COMPANY_KEY), shares, ENTITY_ID, "inner"
    )
    long_df = _cross_join_features(companies, SECTOR_FAMILY, inputs.sectors)
    return long_df.selectExpr(
        *COMPANY_KEY, "feature_name", "coalesce(sums[category], 0) AS revenue_share"
    )


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum environmental adjustments per company, with a flag to distinguish no activity from a total of zero."""
    inputs = Inputs.from_folder(spark, data_dir)
    adjustments = group_sum(inputs.activities, ENTITY_ID, [ADJUSTMENT])
    return _join_to_all_companies(
        inputs, adjustments.withColumn("has_activity", lit(True))
    )


def goal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commitments per company and development goal, filling missing counts with zero."""
    inputs = Inputs.from_folder(spark, data_dir)
    counts = sum_by_category(inputs.goals, ENTITY_ID, GOAL_FAMILY.source)
    long_df = _cross_join_features(
        join_features(inputs.companies.select(*COMPANY_KEY), counts, ENTITY_ID),
        GOAL_FAMILY,
        inputs.goals,
    )
    return long_df.selectExpr(
        *COMPANY_KEY,
        "feature_name",
        "feature_no",
        "coalesce(sums[category], 0) AS n_commitments",
    )


def child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's sector, activity and goal rows and distinct codes, and add a presence flag per table."""
    inputs = Inputs.from_folder(spark, data_dir)
    level_cols = {"n_level_1": "nace_level_1_code", "n_level_2": "nace_level_2_code"}
    counts = _join_to_all_companies(
        inputs,
        count_rows(inputs.sectors, ENTITY_ID, "n_sector_rows", level_cols),
        count_rows(
            inputs.activities,
            ENTITY_ID,
            "n_activity_rows",
            {"n_activity_codes": "activity_code"},
        ),
        count_rows(inputs.goals, ENTITY_ID, "n_goal_rows", {"n_goals": "sdg_id"}),
    )
    return counts.selectExpr(
        "*",
        "n_sector_rows > 0 AS has_sectors",
        "n_activity_rows > 0 AS has_activities",
        "n_goal_rows > 0 AS has_goals",
    )


def activity_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each company's score adjustments by activity type, after trimming whitespace and normalizing case."""
    return totals_by_type(Inputs.from_folder(spark, data_dir).activities)


def benefit_penalty_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each company's environmental benefits and penalties separately, so they do not cancel out."""
    inputs = Inputs.from_folder(spark, data_dir)
    totals = activity_totals(
        inputs.activities, "n_benefits", "n_penalties", "benefit_total", "penalty_total"
    )
    return _join_to_all_companies(inputs, totals)


def derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the overall score from the three ESG pillars, and sum both scopes into operational emissions."""
    return Inputs.from_folder(spark, data_dir).companies.select(
        *COMPANY_KEY,
        weighted_score().alias("weighted_score"),
        (col("target_scope_1") + col("target_scope_2")).alias("operational_emissions"),
    )


def _cross_join_features(
    companies: DataFrame, family: FeatureFamily, category_source: DataFrame
) -> DataFrame:
    """Cross join companies with the family's categories, adding ``feature_no``, ``category`` and ``feature_name``."""
    feature_name = concat(
        lit(family.prefix), col("category").cast("string"), lit(family.suffix)
    )
    return cross_join_categories(companies, family.source, category_source).withColumn(
        "feature_name", feature_name
    )


def _join_to_all_companies(inputs: Inputs, *feature_dfs: DataFrame) -> DataFrame:
    """Left join the feature tables onto all company keys, filling missing values with 0 or false."""
    joined_df = inputs.companies.select(*COMPANY_KEY)
    for feature_df in feature_dfs:
        joined_df = join_features(joined_df, feature_df, ENTITY_ID, fill=True)
    return joined_df
