"""Data quality checks on the inputs, and checks on how well the training set covers the holdout set."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    to_json,
    when,
)

from scopecast.features.baseline import build_candidates, build_features
from scopecast.features.scores import BEST_SCORE, WORST_SCORE, weighted_score
from scopecast.features.spec import HAS_SECTORS
from scopecast.functions.values import round_for_comparison
from scopecast.operators.aggregation import group_sum
from scopecast.operators.columns import normalize_missing_values, stack
from scopecast.operators.encoding import encode_sparse
from scopecast.operators.joins import LookupTable
from scopecast.operators.small import create_small_df
from scopecast.operators.statistics import compute_distribution_drift
from scopecast.schema import (
    ACTIVITIES,
    COMPANY_SET,
    ENTITY_ID,
    GOALS,
    HOLDOUT,
    INPUT_TABLES,
    MEASURES,
    SCORES,
    SECTORS,
    TRAIN,
)
from scopecast.session import run_concurrently
from scopecast.sources.inputs import Inputs, validate_stored_schema
from scopecast.sources.storage import resolve_output_dir
from scopecast.sources.versions import save_table

# Documented limits: the valid range of goal ids, and the tolerances between a total and its components.
FIRST_GOAL, LAST_GOAL = 1, 17
OVERALL_TOLERANCE = 0.001
SHARE_TOLERANCE = 0.01

_RECORD_COL = "record"


def check_data_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share_total: float = 1.0,
) -> DataFrame:
    """Validate the five inputs against their documented rules, count the violations and save the failing rows.

    A schema mismatch fails the job. The result lists every rule, including those with no violations.
    ``share_total`` is the expected sum of a company's sector shares: 1, or 100 for percentages.
    """
    run_concurrently(
        spark, lambda name: validate_stored_schema(spark, data_dir, name), INPUT_TABLES
    )
    rules, violations = find_rule_violations(
        Inputs.from_folder(spark, data_dir), share_total
    )
    saved_violations = save_table(
        violations, f"{resolve_output_dir(spark, output_dir)}/offenders"
    )
    schema = "input_name string, rule_name string, n_breaches bigint"
    zero_counts = create_small_df(spark, [(*rule, 0) for rule in rules], schema)
    return (
        saved_violations.select(*zero_counts.columns)
        .union(zero_counts)
        .groupBy("input_name", "rule_name")
        .agg(F.sum("n_breaches").alias("n_breaches"))
    )


def holdout_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which holdout companies get no baseline prediction and why, and flag values outside the training data."""
    inputs = Inputs.from_folder(spark, data_dir)
    tables = build_features(inputs, carry=["country_code"])
    min_revenue, max_revenue = inputs.train.agg(
        F.min("revenue"), F.max("revenue")
    ).first()
    has_nulls = F.expr(" OR ".join(f"{name} IS NULL" for name in tables.spec.selected))
    flags = {
        "unseen_region": ~col("region_code").isin(
            [region.value for region in tables.spec.regions]
        )
        & col("region_code").isNotNull(),
        "unseen_country": col("feature_no").isNull() & col("country_code").isNotNull(),
        "revenue_outside": ~col("revenue").between(min_revenue, max_revenue),
    }
    return encode_sparse(tables.whole_holdout, "country_code", inputs.train).select(
        ENTITY_ID,
        when(~col(HAS_SECTORS), "no_sector")
        .when(has_nulls, "null_feature")
        .otherwise("scored")
        .alias("outcome"),
        *[coalesce(flag, lit(False)).alias(name) for name, flag in flags.items()],
    )


def train_holdout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each feature between the training and holdout sets."""
    cells = build_candidates(Inputs.from_folder(spark, data_dir)).cells()
    comparable = when(col("feature_name").isin(*MEASURES), col("value")).otherwise(
        round_for_comparison("value")
    )
    return compute_distribution_drift(
        cells.withColumn("value", comparable), COMPANY_SET, "train", "holdout"
    )


def find_rule_violations(
    inputs: Inputs, share_total: float = 1.0
) -> tuple[list[tuple[str, str]], DataFrame]:
    """Return all ``(input_name, rule_name)`` pairs, and one row per violation with the raw record as JSON.

    A duplicated row is listed once under ``repeated_row``, with the number of extra copies as ``n_breaches``.
    """
    companies = {TRAIN: inputs.train, HOLDOUT: inputs.holdout}
    child_tables = {
        SECTORS: inputs.sectors,
        ACTIVITIES: inputs.activities,
        GOALS: inputs.goals,
    }
    invalid_ids = _find_orphan_and_duplicate_ids(companies, child_tables)
    checks = []
    for name, table in companies.items():
        rows = normalize_missing_values(
            inputs.raw(name).withColumn(_RECORD_COL, struct("*"))
        )
        checks.append((name, invalid_ids.join(rows), _build_company_rules(table)))
    for name, table in child_tables.items():
        checks.append(
            (
                name,
                invalid_ids.join(_distinct_rows(inputs.raw(name)), keys=table),
                _build_child_rules(name),
            )
        )
    totals = group_sum(inputs.sectors, ENTITY_ID, ["revenue_pct"]).withColumn(
        _RECORD_COL, struct("*")
    )
    is_total_mismatch = _exceeds_tolerance(
        col("revenue_pct") / share_total - 1, SHARE_TOLERANCE
    )
    checks.append((SECTORS, totals, {"share_total": is_total_mismatch}))
    rules = [(name, rule) for name, _, table_rules in checks for rule in table_rules]
    return rules, reduce(
        DataFrame.unionByName, [_evaluate_rules(*check) for check in checks]
    )


def _find_orphan_and_duplicate_ids(
    companies: dict[str, DataFrame], child_tables: dict[str, DataFrame]
) -> LookupTable:
    """Return the ids that do not match exactly one company row, with ``n_owners``. Clean data has few of these."""
    id_dfs = [
        table.select(
            ENTITY_ID,
            (lit(name in companies) & col(ENTITY_ID).isNotNull()).alias("owns"),
        )
        for name, table in (companies | child_tables).items()
    ]
    parent_counts = (
        reduce(DataFrame.union, id_dfs)
        .groupBy(ENTITY_ID)
        .agg(count_if("owns").alias("n_owners"))
    )
    return LookupTable(parent_counts.filter(col("n_owners") != 1), [ENTITY_ID])


def _distinct_rows(raw: DataFrame) -> DataFrame:
    """Deduplicate rows after normalizing missing values to null, adding a ``copies`` count and the raw record.

    A missing value's raw representation is carried as a number or a flag, which keeps this a hash aggregation.
    """
    markers, raw_fields = {}, []
    for name, data_type in raw.dtypes:
        is_string = data_type == "string"
        marker = col(f"_stored_{name}")
        markers[f"_stored_{name}"] = col(name) == "" if is_string else col(name)
        raw_fields.append(
            coalesce(name, when(marker, "") if is_string else marker).alias(name)
        )
    return (
        normalize_missing_values(
            raw.withColumn(
                "_spellings",
                struct(*[expr.alias(name) for name, expr in markers.items()]),
            )
        )
        .groupBy(*raw.columns)
        .agg(
            F.count("*").alias("copies"),
            *[F.max(f"_spellings.{name}").alias(name) for name in markers],
        )
        .select(*raw.columns, "copies", struct(*raw_fields).alias(_RECORD_COL))
    )


def _build_company_rules(table: DataFrame) -> dict[str, Column]:
    return {
        "null_value": F.expr(" OR ".join(f"{name} IS NULL" for name in table.columns)),
        "repeated_id": col("n_owners") > 1,
        "score_range": (least(*SCORES) < BEST_SCORE)
        | (greatest(*SCORES) > WORST_SCORE),
        "overall_mismatch": _exceeds_tolerance(
            col("overall_score") - weighted_score(), OVERALL_TOLERANCE
        ),
    }


def _build_child_rules(table_name: str) -> dict[str, Column]:
    copies = col("copies")
    rules = {
        "unknown_company": when(col("n_owners") == 0, copies),
        "repeated_row": copies - 1,
    }
    if table_name == GOALS:
        rules["goal_range"] = when(
            col("sdg_id").between(FIRST_GOAL, LAST_GOAL), 0
        ).otherwise(copies)
    return rules


def _exceeds_tolerance(difference: Column, tolerance: float) -> Column:
    return round_for_comparison(F.abs(difference)) > tolerance


def _evaluate_rules(
    table_name: str, rows: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    """Evaluate all of a table's rules in one scan. Each rule is a violation count or a boolean, where true is 1."""
    counts = {
        rule: {"n_breaches": count.cast("bigint")} for rule, count in rules.items()
    }
    violations = stack(rows, [ENTITY_ID, _RECORD_COL], "rule_name", counts).filter(
        col("n_breaches") > 0
    )
    record_json = to_json(_RECORD_COL, {"ignoreNullFields": "false"}).alias(_RECORD_COL)
    return violations.select(
        lit(table_name).alias("input_name"),
        "rule_name",
        "n_breaches",
        ENTITY_ID,
        record_json,
    )
