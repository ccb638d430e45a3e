"""Baseline feature tables: measures, region indicators, sector shares, net activity adjustment and goal counts.

There are dozens of candidate features, but only a few are non-zero for any company. They are stored in a sparse
map per company and expanded into columns only after feature selection. The build therefore takes two queries
whose plans do not grow with vocabulary size:

1. Sum the child tables by company and feature, collect the sums into a map, and join it to the companies.
2. Scan the result once to compute the vocabularies and each candidate's variance.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, map_from_entries

from scopecast.features.spec import (
    GOAL_FAMILY,
    HAS_SECTORS,
    REGION_FAMILY,
    SECTOR_FAMILY,
    SUMS,
    FeatureSpec,
)
from scopecast.functions.sql_text import literal
from scopecast.operators.aggregation import collect_by_key
from scopecast.operators.columns import select_columns
from scopecast.operators.joins import join_features
from scopecast.operators.selection import VARIANCE_THRESHOLD, filter_by_variance
from scopecast.operators.small import CollectLimit, create_small_df
from scopecast.operators.statistics import EMPTY_STATS, Spread, summary_stat_exprs
from scopecast.schema import (
    ADJUSTMENT,
    COMPANY_KEY,
    COMPANY_SET,
    ENTITY_ID,
    MEASURES,
    TARGETS,
)
from scopecast.session import materialize
from scopecast.sources.inputs import Inputs

# Maximum number of candidates whose names and variances are collected. Only selected features become columns.
MAX_CANDIDATES = CollectLimit(
    "spark.scopecast.maxCandidates", 100_000, "candidate features"
)


class FeatureStats(NamedTuple):
    """Statistics for a feature over the companies that have an explicit entry for it.

    ``n_stated`` counts those with sector rows per company set, and ``spread`` summarizes their training values.
    ``in_train`` is true if any training company has an entry, with or without sector rows.
    """

    in_train: bool
    n_stated: Mapping[str, int]
    spread: Spread


@dataclass(frozen=True)
class FeatureTables:
    """Materialized features for all training and holdout companies.

    ``joined`` holds the companies joined to their ``child_sums``. ``census`` maps feature names to their statistics.
    """

    spec: FeatureSpec
    joined: DataFrame
    census: Mapping[str, FeatureStats]

    @cached_property
    def spreads(self) -> dict[str, Spread]:
        """Training-set summary statistics for each candidate feature, keyed by column."""
        sparse_stats = {
            column: self.census[name].spread
            for column, name in self.spec.candidates.items()
        }
        return {
            column: stats if column in MEASURES else stats.padded(self.n_train)
            for column, stats in sparse_stats.items()
        }

    @property
    def n_train(self) -> int:
        """The number of rows in ``train``."""
        return self.census["revenue"].n_stated["train"]

    @cached_property
    def rows(self) -> DataFrame:
        """All companies with their selected features, targets and ``has_sectors``."""
        return self.spec.expand(self.joined.filter(f"{COMPANY_SET} IS NOT NULL"))

    @property
    def kept(self) -> DataFrame:
        """Training and holdout companies that have sector rows."""
        return self.rows.filter(HAS_SECTORS)

    @property
    def train(self) -> DataFrame:
        """Training companies that have sector rows."""
        return self.rows.filter(f"{HAS_SECTORS} AND {COMPANY_SET} = 'train'")

    @property
    def holdout(self) -> DataFrame:
        """Holdout companies that have sector rows."""
        return self.rows.filter(f"{HAS_SECTORS} AND {COMPANY_SET} = 'holdout'")

    @property
    def whole_holdout(self) -> DataFrame:
        """All holdout companies; those without sector rows have 0 for every sector."""
        return self.rows.filter(f"{COMPANY_SET} = 'holdout'")

    def cells(self) -> DataFrame:
        """Unpivot the ``kept`` companies' candidates to ``company_set``, ``feature_name``, ``value`` and ``weight``.

        Implicit zeros become one weighted row per feature and company set, which greatly reduces the row count.
        """
        companies = self.joined.filter(f"{HAS_SECTORS} AND {COMPANY_SET} IS NOT NULL")
        explicit_df = _unpivot_features(companies).selectExpr(
            COMPANY_SET, "key AS feature_name", "value", "1L AS weight"
        )
        unseen_regions = sorted(self.census.keys() - self.spec.candidates.values())
        zero_rows = [
            (company_set, name, 0.0, n_companies - stats.n_stated[company_set])
            for company_set, n_companies in self.census["revenue"].n_stated.items()
            for name, stats in self.census.items()
        ]
        long_df = explicit_df.union(
            create_small_df(companies.sparkSession, zero_rows, explicit_df.schema)
        )
        return long_df.filter(
            (col("weight") > 0) & ~col("feature_name").isin(unseen_regions)
        )

    def selecting(self, columns: Iterable[str]) -> "FeatureTables":
        """Return a copy with ``columns`` as the selected features."""
        return replace(self, spec=replace(self.spec, selected=tuple(columns)))


def child_sums(inputs: Inputs) -> DataFrame:
    """Aggregate the child tables by entity ID into ``has_sectors`` and a map of feature names to values.

    Rows are pre-aggregated by feature before the shuffle, so even a skewed key with a third of all rows has at
    most one entry per feature.
    """

    def sum_by_feature(
        df: DataFrame, code_cols: list[str], name_sql: str, value_sql: str
    ) -> DataFrame:
        totals = df.groupBy(ENTITY_ID, *code_cols).agg(
            expr(f"coalesce(sum({value_sql}), 0D) AS value")
        )
        return totals.selectExpr(ENTITY_ID, f"{name_sql} AS name", "value")

    entries = (
        sum_by_feature(
            inputs.sectors,
            [SECTOR_FAMILY.source],
            SECTOR_FAMILY.name_sql,
            "revenue_pct",
        )
        .union(sum_by_feature(inputs.activities, [], literal(ADJUSTMENT), ADJUSTMENT))
        .union(
            sum_by_feature(
                inputs.goals, [GOAL_FAMILY.source], GOAL_FAMILY.name_sql, "1D"
            )
        )
        .filter("name IS NOT NULL")
    )
    aggregates = {
        SUMS: expr("collect_list(struct(name, value))"),
        HAS_SECTORS: expr(f"max(startswith(name, '{SECTOR_FAMILY.prefix}'))"),
    }
    return collect_by_key(entries, ENTITY_ID, aggregates).withColumn(
        SUMS, map_from_entries(SUMS)
    )


def add_features(companies: DataFrame, sums: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Join companies to their ``child_sums`` and add the selected features and ``has_sectors``."""
    return spec.expand(join_features(companies, sums, ENTITY_ID))


def build_candidates(
    inputs: Inputs, carry: Sequence[str] = (), sums: DataFrame | None = None
) -> FeatureTables:
    """Build feature tables with all candidate features.

    ``carry`` lists company columns to pass through besides the region. ``sums`` supplies precomputed ``child_sums``.
    """
    companies = select_columns(
        inputs.companies, [*COMPANY_KEY, "region_code", *carry, *MEASURES, *TARGETS]
    )
    sums = child_sums(inputs) if sums is None else sums
    # The full outer join retains orphan IDs, whose codes also belong in the vocabularies.
    joined = materialize(companies.join(sums, ENTITY_ID, "full"))
    feature_stats = _compute_feature_stats(joined)
    spec = FeatureSpec(
        regions=REGION_FAMILY.vocabulary(
            name for name, stats in feature_stats.items() if stats.in_train
        ),
        sectors=SECTOR_FAMILY.vocabulary(feature_stats),
        goals=GOAL_FAMILY.vocabulary(feature_stats, int),
    )
    return FeatureTables(spec, joined, feature_stats).selecting(spec.candidates)


def build_features(
    inputs: Inputs,
    carry: Sequence[str] = (),
    sums: DataFrame | None = None,
    threshold: float = VARIANCE_THRESHOLD,
) -> FeatureTables:
    """Build feature tables, selecting features by a variance threshold on the training set."""
    candidates = build_candidates(inputs, carry, sums)
    return candidates.selecting(filter_by_variance(candidates.spreads, threshold))


def _unpivot_features(joined: DataFrame) -> DataFrame:
    """Unpivot each company's measures, region and child sums into ``key`` and ``value`` rows."""
    fact_exprs = {literal(name): name for name in MEASURES} | {
        REGION_FAMILY.name_sql: "1D"
    }
    fact_structs = ", ".join(
        f"named_struct('key', {name}, 'value', {value})"
        for name, value in fact_exprs.items()
    )
    entries = (
        f"inline(concat(array({fact_structs}), coalesce(map_entries({SUMS}), array())))"
    )
    return joined.selectExpr(COMPANY_SET, HAS_SECTORS, entries).filter(
        "key IS NOT NULL"
    )


def _compute_feature_stats(joined: DataFrame) -> dict[str, FeatureStats]:
    stats_df = (
        _unpivot_features(joined)
        .selectExpr("key", HAS_SECTORS, f"{COMPANY_SET} = 'train' AS is_train", "value")
        .withColumn("value", expr(f"IF({HAS_SECTORS} AND is_train, value, NULL)"))
        .groupBy("key")
        .agg(
            expr("count_if(is_train) > 0"),
            expr(f"count_if({HAS_SECTORS} AND is_train)"),
            expr(f"count_if({HAS_SECTORS} AND NOT is_train)"),
            *summary_stat_exprs(),
        )
    )
    feature_stats = dict.fromkeys(
        [*MEASURES, ADJUSTMENT],
        FeatureStats(False, {"train": 0, "holdout": 0}, EMPTY_STATS),
    )
    for name, in_train, n_train, n_holdout, *summary_stats in MAX_CANDIDATES.collect(
        stats_df
    ):
        feature_stats[name] = FeatureStats(
            in_train, {"train": n_train, "holdout": n_holdout}, Spread(*summary_stats)
        )
    return feature_stats
