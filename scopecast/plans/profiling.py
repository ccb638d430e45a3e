"""Jobs that profile the input data and features before modelling."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    log1p,
    percentile_approx,
    rlike,
    skewness,
    stddev_pop,
    struct,
    when,
)

from scopecast.features.baseline import build_candidates, build_features
from scopecast.features.sizes import SIZE_COLUMNS
from scopecast.functions.aggregates import total, varies, weighted_mean
from scopecast.functions.sql_text import literal_array
from scopecast.functions.values import non_negative, fill_unknown, round_for_comparison
from scopecast.operators.columns import stack, unpivot_features
from scopecast.operators.statistics import standardize
from scopecast.schema import COMPANY_KEY, COMPANY_SET, ENTITY_ID
from scopecast.sources.inputs import Inputs

# Regex patterns matching the feature names in the region, sector and goal families.
FAMILY_PATTERNS = ("^region_code", "^sect_", "^sdg_")
PERCENTILES = (1, 25, 50, 75, 99)
# The rank error of an approximate quantile is at most count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# The relative standard error of an approximate distinct count.
DISTINCT_COUNT_ERROR = 0.02


def feature_family_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the region, sector and goal features by name pattern and summarize them for train and holdout."""
    tables = build_candidates(Inputs.from_folder(spark, data_dir))
    profile_df = (
        tables.cells()
        .groupBy("feature_name", COMPANY_SET)
        .agg(
            F.sum("weight").alias("n_companies"),
            total(when(round_for_comparison("value") != 0, col("weight"))).alias(
                "n_nonzero"
            ),
            weighted_mean("value", "weight").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    patterns = F.filter(
        literal_array(FAMILY_PATTERNS, "string"),
        lambda pattern: rlike("feature_name", pattern),
    )
    return profile_df.select(explode(patterns).alias("name_pattern"), "*")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the selected train and holdout features using the training set's mean and standard deviation."""
    tables = build_features(Inputs.from_folder(spark, data_dir))
    stats = {column: tables.spreads[column] for column in tables.spec.selected}
    long_df = unpivot_features(
        standardize(tables.kept, stats), COMPANY_KEY, tables.spec.names
    )
    return long_df.select(
        *COMPANY_KEY, "feature_name", col("value").alias("scaled_value")
    )


def log_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skewness of revenue and both targets before and after a log transform."""
    stats_structs = []
    for name in SIZE_COLUMNS:
        for scale, value in {
            "raw": non_negative(name),
            "log": log1p(non_negative(name)),
        }.items():
            stats = struct(
                lit(name).alias("column_name"),
                lit(scale).alias("value_form"),
                count(value).alias("n_values"),
                count_if(value.isNull()).alias("n_skipped"),
                avg(value).alias("mean_value"),
                stddev_pop(value).alias("std_value"),
                when(varies(value), skewness(value)).alias("skew"),
            )
            stats_structs.append(stats)
    train_df = Inputs.from_folder(spark, data_dir).train
    return train_df.agg(array(*stats_structs).alias("reports")).select(
        inline("reports")
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of revenue and emissions per region, using mergeable sketches to avoid a sort."""
    train_df = Inputs.from_folder(spark, data_dir).train.withColumn(
        "region_code", fill_unknown("region_code")
    )
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles_df = (
        unpivot_features(train_df, ["region_code"], SIZE_COLUMNS)
        .filter(col("value").isNotNull())
        .groupBy("region_code", col("feature_name").alias("column_name"))
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("values"),
        )
    )
    quantile_cols = {
        percentile: {
            "n_values": col("n_values"),
            "quantile_value": col("values")[index],
        }
        for index, percentile in enumerate(PERCENTILES)
    }
    return stack(
        quantiles_df, ["region_code", "column_name"], "percent_point", quantile_cols
    )


def approx_child_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct company count per sector, activity and goal code to identify codes too rare to encode."""
    inputs = Inputs.from_folder(spark, data_dir)
    sources = {
        "sector": (inputs.sectors, "nace_level_2_code"),
        "activity": (inputs.activities, "activity_code"),
        "goal": (inputs.goals, "sdg_id"),
    }
    code_dfs = [
        df.select(
            lit(kind).alias("code_kind"),
            col(code_col).cast("string").alias("code"),
            ENTITY_ID,
        ).dropna()
        for kind, (df, code_col) in sources.items()
    ]
    return (
        reduce(DataFrame.union, code_dfs)
        .groupBy("code_kind", "code")
        .agg(
            count("*").alias("n_rows"),
            approx_count_distinct(ENTITY_ID, DISTINCT_COUNT_ERROR).alias(
                "approx_companies"
            ),
        )
    )
