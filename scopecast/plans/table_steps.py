"""Feature pipeline steps, each runnable as a standalone job to inspect the wide table it produces.

Column names derived from codes are data-dependent; see ``operators.encoding.Category`` for the naming rules.
"""

from pyspark.sql import DataFrame, SparkSession

from scopecast.features.activities import activity_type_columns
from scopecast.features.baseline import build_candidates
from scopecast.features.saved import load_or_build_features, publish_features
from scopecast.features.sectors import SECTOR, sector_totals
from scopecast.features.sizes import SIZE_COLUMNS
from scopecast.features.spec import SECTOR_FAMILY
from scopecast.operators.aggregation import group_sum, pivot_sum, weighted_average
from scopecast.operators.columns import (
    affix_columns,
    drop_columns,
    fill_null,
    fill_nulls_by_substring,
    log_transform,
    select_by_regex,
    select_by_substring,
    select_columns,
)
from scopecast.operators.encoding import fit_vocabulary, one_hot_encode
from scopecast.operators.joins import join_features, add_presence_flag
from scopecast.schema import ADJUSTMENT, COMPANY_KEY, ENTITY_ID, TARGETS
from scopecast.sources.inputs import Inputs
from scopecast.sources.storage import resolve_output_dir


def reported_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each train company's two labels."""
    return select_columns(
        Inputs.from_folder(spark, data_dir).train, [ENTITY_ID, *TARGETS]
    )


def goal_commitment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the goal names, which are redundant with the goal ids."""
    return drop_columns(Inputs.from_folder(spark, data_dir).goals, ["sdg_name"])


def encoded_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the holdout companies' region, using the regions seen in train."""
    inputs = Inputs.from_folder(spark, data_dir)
    return one_hot_encode(
        inputs.holdout, "region_code", fit_vocabulary(inputs.train, "region_code")
    )


def encoded_pledges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each pledge's goal id, with the columns in numeric order."""
    pledges = goal_commitment_ids(spark, data_dir)
    return one_hot_encode(pledges, "sdg_id", fit_vocabulary(pledges, "sdg_id"))


def pledge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's pledges per goal by summing the goal indicators."""
    return group_sum(encoded_pledges(spark, data_dir), ENTITY_ID)


def net_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the environmental score adjustments per company."""
    return group_sum(
        Inputs.from_folder(spark, data_dir).activities, ENTITY_ID, [ADJUSTMENT]
    )


def adjustments_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the environmental score adjustments per company, with one column per activity type."""
    return activity_type_columns(Inputs.from_folder(spark, data_dir).activities)


def shares_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the revenue shares to one row per company and one column per level-1 sector."""
    return _pivot_shares(Inputs.from_folder(spark, data_dir).sectors, suffix="")


def named_sector_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the pivoted share columns to their feature names, such as ``sect_C_pct`` for sector C."""
    # The vocabulary adds the suffix, because the number that resolves name collisions has to come after it.
    shares = _pivot_shares(
        Inputs.from_folder(spark, data_dir).sectors, SECTOR_FAMILY.suffix
    )
    return affix_columns(shares, SECTOR_FAMILY.prefix, keep=[ENTITY_ID])


def companies_with_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sector shares to the train companies, dropping the companies that have none."""
    return join_features(
        Inputs.from_folder(spark, data_dir).train,
        named_sector_shares(spark, data_dir),
        ENTITY_ID,
        "inner",
    )


def companies_with_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the net adjustment to the train companies, leaving it null for those without activities."""
    return join_features(
        Inputs.from_folder(spark, data_dir).train,
        net_adjustments(spark, data_dir),
        ENTITY_ID,
        "left",
    )


def companies_with_filled_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the adjustment with a neutral 0 for train companies without activities."""
    return fill_null(companies_with_adjustment(spark, data_dir), [ADJUSTMENT])


def companies_with_filled_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the pledge counts to the train companies, and fill nulls in all goal columns with 0."""
    joined = join_features(
        Inputs.from_folder(spark, data_dir).train,
        pledge_counts(spark, data_dir),
        ENTITY_ID,
        "left",
    )
    return fill_nulls_by_substring(joined, "sdg")


def companies_with_presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each company has any activities and any pledges; having none is a signal too."""
    inputs = Inputs.from_folder(spark, data_dir)
    flagged = add_presence_flag(
        inputs.companies.select(*COMPANY_KEY),
        inputs.activities,
        ENTITY_ID,
        "has_activities",
    )
    return add_presence_flag(flagged, inputs.goals, ENTITY_ID, "has_goals")


def sector_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the train companies' sector features by a regex on the column names."""
    return select_by_regex(
        build_candidates(Inputs.from_folder(spark, data_dir)).train,
        "^sect_",
        keep=[ENTITY_ID],
    )


def goal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the train companies' goal features by a substring of the column names."""
    return select_by_substring(
        build_candidates(Inputs.from_folder(spark, data_dir)).train,
        "sdg",
        keep=[ENTITY_ID],
    )


def sector_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the train companies' environmental score per level-2 sector, weighted by revenue share."""
    inputs = Inputs.from_folder(spark, data_dir)
    joined = join_features(
        sector_totals(inputs.positive_shares, [2]), inputs.train, ENTITY_ID, "inner"
    )
    return weighted_average(joined, SECTOR, "environmental_score", "revenue_share")


def log_revenue_and_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the train companies' revenue and emissions."""
    return log_transform(
        select_columns(
            Inputs.from_folder(spark, data_dir).train, [ENTITY_ID, *SIZE_COLUMNS]
        ),
        SIZE_COLUMNS,
    )


def write_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save both feature tables, replacing existing ones, and return the saved train table."""
    return publish_features(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    ).train


def read_holdout_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the saved holdout feature table from the output directory, building it first if it does not exist."""
    return load_or_build_features(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    ).holdout


def _pivot_shares(sectors: DataFrame, suffix: str) -> DataFrame:
    vocabulary = fit_vocabulary(sectors, SECTOR_FAMILY.source, prefix="", suffix=suffix)
    return pivot_sum(
        sectors, ENTITY_ID, SECTOR_FAMILY.source, "revenue_pct", vocabulary
    )
