"""Tests for the query plan properties that keep jobs fast on large and skewed tables."""

import json
import re

import pytest

from scopecast.features.baseline import child_sums
from scopecast.operators import aggregation
from scopecast.plans import (
    company_features,
    emitters,
    evaluation,
    ingestion,
    quality,
    quality_sql,
    sector_mix,
)
from scopecast.plans.company_features_sql import CHILD_COUNTS
from scopecast.plans.peer_estimates import peer_median_estimates
from scopecast.plans.peer_estimates_sql import PEER_MEDIAN_ESTIMATES
from scopecast.schema import CHILD_TABLES, INPUT_TABLES
from scopecast.session import BROADCAST_SETTING
from scopecast.sources.inputs import Inputs, read_table
from scopecast.sources.versions import VersionedTable
from tests import made_up
from tests.support import (
    DataSet,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)


@pytest.fixture
def repeated(spark, tmp_path):
    """Return the edge-case dataset with every third row duplicated, including in the company tables."""
    tables = made_up.awkward_tables()
    tables_with_duplicates = {
        name: tables[name] + tables[name][::3] for name in INPUT_TABLES
    }
    return DataSet(spark, made_up.write_tables(tables_with_duplicates, tmp_path))


def test_child_sums_aggregate_before_shuffle_and_prune_name_columns(spark, generated):
    plan = get_physical_plan(child_sums(Inputs.from_folder(spark, generated.folder)))
    assert re.findall("Exchange|partial_sum", plan) == [
        "Exchange",
        *["Exchange", "partial_sum"] * 3,
    ]
    assert "_name" not in plan


def test_multiple_distinct_counts_shuffle_one_row_per_key_and_task(spark):
    df = spark.range(6000, numPartitions=2).selectExpr(
        "least(id % 5, 2) AS key", "id % 7 AS a", "id % 11 AS b"
    )
    counts_df = aggregation.count_rows(df, "key", "n_rows", {"n_a": "a", "n_b": "b"})
    assert collect_sorted_rows(counts_df) == [
        (0, 1200, 7, 11),
        (1, 1200, 7, 11),
        (2, 3600, 7, 11),
    ]
    assert count_shuffled_rows(counts_df) == 3 * 2


def test_counts_include_duplicate_rows_and_exclude_null_keys_and_missing_codes(spark):
    records = [
        (1, "C", "01"),
        (1, "C", "01"),
        (1, "c", "1"),
        (1, "C ", None),
        (2, "", ""),
        (2, None, None),
    ]
    df = spark.createDataFrame(
        [*records, (None, "C", "01")], "key bigint, a string, b string"
    )
    counts_df = aggregation.count_rows(df, "key", "n_rows", {"n_a": "a", "n_b": "b"})
    assert collect_sorted_rows(counts_df) == [(1, 4, 3, 2), (2, 2, 0, 0)]
    assert {data_type for _, data_type in counts_df.dtypes} == {"bigint"}
    assert aggregation.count_rows(
        df.filter("key > 2"), "key", "n_rows", {"n_a": "a", "n_b": "b"}
    ).isEmpty()


def test_child_counts_avoid_expand_and_preserve_duplicate_companies(spark, repeated):
    assert "Expand" not in get_physical_plan(
        company_features.child_counts(spark, repeated.folder)
    )
    assert_same_rows(
        repeated.run(company_features.child_counts), repeated.sql(CHILD_COUNTS)
    )


def test_positive_share_filter_is_pushed_down(spark, generated, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    assert "GreaterThan(revenue_pct,0.0)" in get_physical_plan(
        sector_mix.dominant_sector(spark, generated.folder)
    )


def test_data_rules_group_each_table_once_without_broadcast_and_preserve_raw_values(
    awkward, configure, monkeypatch, tmp_path
):
    spark = awkward.spark
    original_distinct_rows = quality._distinct_rows
    n_grouped = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_grouped.add(len(batch))
            yield batch

    def spy_distinct_rows(raw_df):
        distinct_df = original_distinct_rows(raw_df)
        return distinct_df.mapInArrow(count_rows, distinct_df.schema)

    configure(BROADCAST_SETTING, -1)
    monkeypatch.setattr("scopecast.operators.joins.MIN_ROWS_PER_SALT", 10)
    monkeypatch.setattr(quality, "_distinct_rows", spy_distinct_rows)
    assert_same_rows(
        awkward.run(quality.check_data_rules, tmp_path),
        awkward.sql(quality_sql.RULE_VIOLATIONS),
    )
    n_distinct = sum(
        original_distinct_rows(read_table(spark, awkward.folder, name)).count()
        for name in CHILD_TABLES
    )
    assert n_grouped.value == n_distinct
    violations = (
        VersionedTable(spark, f"{tmp_path}/offenders")
        .read()
        .filter("rule_name = 'null_value'")
        .collect()
    )
    assert {"NaN", "Infinity", "", None} <= {
        value for row in violations for value in json.loads(row.record).values()
    }


def test_peer_medians_deduplicate_estimates_with_shuffle_joins(repeated, configure):
    configure(BROADCAST_SETTING, -1)
    assert_same_rows(
        repeated.run(peer_median_estimates),
        repeated.sql(PEER_MEDIAN_ESTIMATES).drop_duplicates(),
    )


def test_top_emitters_apply_window_group_limit_before_shuffle(spark, generated):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(emitters.top_emitters_per_sector(spark, generated.folder)),
    )


@pytest.mark.parametrize(
    "job",
    [
        company_features.region_indicators,
        company_features.child_counts,
        sector_mix.dominant_sector,
        emitters.activity_goal_emission_signal,
        evaluation.balanced_folds,
        ingestion.infer_csv_schemas,
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    job, spark, generated
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython",
        get_physical_plan(job(spark, generated.folder)),
    )
