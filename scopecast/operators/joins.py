"""Join operators for feature engineering.

``join_features`` joins two entity-level tables whose sizes scale together. ``LookupTable`` joins per-group
aggregates back onto rows, where the join key may be heavily skewed.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from scopecast.functions.sql_text import column, quote
from scopecast.operators.columns import fill_null, require_columns, select_columns
from scopecast.session import (
    PARTITIONS_SETTING,
    get_broadcast_threshold,
    coalesce_partitions,
    materialize,
)

# A key is hot if its row count exceeds both this fraction of an average shuffle partition and MIN_ROWS_PER_SALT.
HOT_KEY_FRACTION = 1 / 8
MIN_ROWS_PER_SALT = 1_000

_FIELD_BYTES = 16
_BYTES_PER_TASK = 4 << 20
_SALT_COL = "_salt"
_USE_COUNT_COL = "_uses"


def join_features(
    facts: DataFrame,
    features: DataFrame,
    key: str,
    how: str = "left",
    fill: bool = False,
) -> DataFrame:
    """Join ``features``, which must have at most one row per key, onto ``facts``.

    ``how="inner"`` drops unmatched fact rows; ``how="left"`` keeps them. ``fill`` replaces null features with zeros.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    feature_cols = [name for name in features.columns if name != key]
    duplicate_cols = sorted(set(feature_cols) & set(facts.columns))
    if duplicate_cols:
        raise ValueError(f"Both tables have the columns {duplicate_cols}.")
    # Force a sort-merge join: Spark estimates aggregates from their compressed source and may broadcast oversized ones.
    joined = facts.join(features.hint("merge"), key, how)
    if facts.columns[0] != key:
        joined = select_columns(joined, [*facts.columns, *feature_cols])
    return fill_null(joined, feature_cols) if fill else joined


def add_presence_flag(
    facts: DataFrame, child: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the key exists in ``child``."""
    return join_features(
        facts,
        child.select(column(key)).distinct().withColumn(flag_col, lit(True)),
        key,
        fill=True,
    )


class LookupTable:
    """A lookup table with one row per key, for joins on keys that may be heavily skewed.

    The table is materialized once and broadcast if its estimated size is within the session's broadcast threshold.
    Otherwise both sides are shuffled and hot keys are salted. Joins are null-safe, matching ``groupBy`` semantics.

    A table aggregated from the input rows usually has a per-key row count. Pass that column as ``uses`` to
    avoid recounting; keys missing from the table are then assumed to be rare.
    """

    def __init__(self, table: DataFrame, on: Sequence[str], uses: str | None = None):
        require_columns(table, on)
        table = materialize(table)
        self.on = list(on)
        self.uses = uses
        use_count_sql = quote(uses) if uses else "0"
        agg_exprs = [
            "count(*)",
            f"sum({_row_size_sql(table)})",
            f"sum({use_count_sql})",
            f"max({use_count_sql})",
        ]
        stats = table.selectExpr(
            *[f"coalesce({expr}, 0)" for expr in agg_exprs]
        ).first()
        self.n_rows, n_bytes, self.n_uses, self._most_uses = stats
        self.table = coalesce_partitions(table, n_bytes / _BYTES_PER_TASK)
        self.is_small = n_bytes <= get_broadcast_threshold(table.sparkSession)

    def join(
        self, rows: DataFrame, how: str = "left", keys: DataFrame | None = None
    ) -> DataFrame:
        """Join the lookup table's non-key columns onto ``rows``; ``how`` is ``"left"`` or ``"inner"``.

        Detecting hot keys takes one scan of the key columns. If ``rows`` is expensive to compute, pass any
        DataFrame with a similar key distribution as ``keys`` to scan instead.
        """
        if self.is_small:
            return _join_null_safe(rows, broadcast(self.table), self.on, how)
        hot_keys = self._hot_keys(rows if keys is None else keys)
        if hot_keys is None:
            return _join_null_safe(rows, self.table.hint("merge"), self.on, how)
        tagged_rows, tagged_table = (
            _join_null_safe(df, hot_keys, self.on, "left") for df in (rows, self.table)
        )
        n_salts = coalesce(_SALT_COL, lit(1))
        # Salt with a row hash instead of a random number so that task retries are deterministic.
        row_hash = F.hash(
            *[
                column(name)
                for name, data_type in rows.dtypes
                if "map<" not in data_type
            ]
        )
        salted_rows = tagged_rows.withColumn(_SALT_COL, pmod(row_hash, n_salts))
        salted_table = tagged_table.withColumn(
            _SALT_COL, explode(sequence(lit(0), n_salts - 1))
        )
        return _join_null_safe(
            salted_rows, salted_table.hint("merge"), [*self.on, _SALT_COL], how
        ).drop(_SALT_COL)

    def prune(self, rows: DataFrame) -> DataFrame:
        """Drop unmatched rows if no shuffle is needed. This is a best-effort optimization, not a reliable filter."""
        return (
            _join_null_safe(rows, broadcast(self.table), self.on, "left_semi")
            if self.is_small
            else rows
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows that ``prune`` keeps and the rows that it drops."""
        if not self.is_small:
            return rows, rows.limit(0)
        return self.prune(rows), _join_null_safe(
            rows, broadcast(self.table), self.on, "left_anti"
        )

    def _hot_keys(self, keys: DataFrame) -> DataFrame | None:
        """Return the hot keys (at most eight per shuffle partition) with their salt counts, or None if none are hot."""
        if self.uses:
            counts = self.table.select(
                *map(column, self.on), column(self.uses).alias(_USE_COUNT_COL)
            )
            total_rows = self.n_uses
            max_count = self._most_uses
        else:
            counts, total_rows, max_count = _find_frequent_keys(keys, self.on)
        rows_per_partition = total_rows / int(
            keys.sparkSession.conf.get(PARTITIONS_SETTING)
        )
        rows_per_salt = max(HOT_KEY_FRACTION * rows_per_partition, MIN_ROWS_PER_SALT)
        if max_count <= rows_per_salt:
            return None
        hot_keys = counts.filter(col(_USE_COUNT_COL) > rows_per_salt)
        return broadcast(
            hot_keys.withColumn(
                _SALT_COL, ceil(col(_USE_COUNT_COL) / rows_per_salt)
            ).drop(_USE_COUNT_COL)
        )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    uses: str | None = None,
) -> DataFrame:
    """Join ``table`` onto ``rows`` through a single-use ``LookupTable``."""
    return LookupTable(table, on, uses).join(rows, how)


def _find_frequent_keys(
    keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, int, int]:
    """Return frequent keys with their counts, the total row count and the largest frequent-key count, in one scan."""
    counts = keys.groupBy(*map(column, on)).agg(count("*").alias(_USE_COUNT_COL))
    frequent_key = when(
        col(_USE_COUNT_COL) > MIN_ROWS_PER_SALT, struct(*map(column, on))
    ).alias("key")
    pooled_counts = materialize(
        counts.groupBy(frequent_key).agg(F.sum(_USE_COUNT_COL).alias(_USE_COUNT_COL))
    )
    is_frequent = col("key").isNotNull()
    total_rows, max_count = pooled_counts.agg(
        F.sum(_USE_COUNT_COL), F.max(when(is_frequent, col(_USE_COUNT_COL)))
    ).first()
    return (
        pooled_counts.filter(is_frequent).select("key.*", _USE_COUNT_COL),
        total_rows or 0,
        max_count or 0,
    )


def _row_size_sql(df: DataFrame) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes, erring on the high side."""
    size_exprs = [f"{_FIELD_BYTES * len(df.columns)}L"]
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quote(name)}), 0)")
        elif "<" in data_type:
            size_exprs.append(
                f"coalesce(4 * octet_length(CAST({quote(name)} AS STRING)), 0)"
            )
    return " + ".join(size_exprs)


def _join_null_safe(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {name: f"_key_{i}" for i, name in enumerate(on)}
    join_condition = reduce(
        and_,
        [column(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()],
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
