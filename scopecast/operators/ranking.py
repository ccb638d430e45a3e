"""Exact row numbers, ranks, running totals and order statistics for groups of any size.

A window function sends a whole group to one task, which fails under skew, such as a sector or region with a third
of all rows. These operators range-partition the table instead, so a large group spans many tasks. Each partition
computes a local result and then adds an offset from the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    struct,
    xxhash64,
)

from scopecast.operators.joins import LookupTable, join_lookup
from scopecast.session import materialize

# Maximum rows per group to process with a plain window function.
MAX_WINDOW_ROWS = 1_000_000
# Maximum number of groups whose target bucket range is broadcast (three numbers per group).
MAX_BROADCAST_GROUPS = 50_000

_PARTITION_COL = "_slice"
_BUCKET_COL = "_band"
_BUCKETS_PER_LOG_UNIT = 32
# Shifts the logarithm of the smallest positive double above zero.
_LOG_OFFSET = 750


def add_row_index(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a 0-based ``position`` in the existing row order, without sorting. Also returns the row count."""
    partitioned = _materialize_partitions(df)
    offsets = _compute_partition_offsets(partitioned, ())
    return _add_positions(partitioned, offsets).drop("group_size"), offsets.n_uses


def add_presorted_row_numbers(
    df: DataFrame, group_by: Sequence[str], piece: str
) -> DataFrame:
    """Like ``add_row_numbers`` but without the sort, for groups stored in ordered chunks, such as file blocks."""
    partitioned = _materialize_partitions(df).withColumn(_PARTITION_COL, col(piece))
    return _add_positions(
        partitioned, _compute_partition_offsets(partitioned, group_by)
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` (0-based within the group) and ``group_size``. ``order_by`` should end in a unique key."""
    partitioned = _materialize_partitions(_range_sort(df, [*group_by, *order_by]))
    return _add_positions(
        partitioned, _compute_partition_offsets(partitioned, group_by)
    )


def rank_rows(
    df: DataFrame, value: str, key: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Number the rows by ``value`` and the unique ``key``, and add ``rank`` by ``value``, as in SQL ``RANK``."""
    numbered = add_row_numbers(df, [value, key], group_by)
    value_counts = numbered.groupBy(*group_by, value).agg(
        F.count("*").alias("_tied"), F.min("position").alias("_first")
    )
    return (
        join_lookup(
            numbered,
            value_counts.filter(col("_tied") > 1),
            [*group_by, value],
            uses="_tied",
        )
        .withColumn("rank", coalesce("_first", "position") + 1)
        .drop("_first", "_tied")
    )


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    sums: Mapping[str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total, including the current row, for each ``{output column: source column}`` in ``sums``."""
    partitioned = _materialize_partitions(_range_sort(df, [*group_by, *order_by]))
    sum_exprs = [F.sum(source).alias(name) for name, source in sums.items()]
    partition_totals = partitioned.groupBy(*group_by, _PARTITION_COL).agg(
        F.count("*").alias("_rows"), *sum_exprs
    )
    offset_window = _cumulative_window(group_by, [_PARTITION_COL])
    offsets = partition_totals.select(
        *group_by,
        _PARTITION_COL,
        "_rows",
        *[(F.sum(name).over(offset_window) - col(name)).alias(name) for name in sums],
    )
    local_window = _cumulative_window([*group_by, _PARTITION_COL], order_by)
    return (
        join_lookup(
            partitioned, offsets, [*group_by, _PARTITION_COL], "inner", uses="_rows"
        )
        .withColumns(
            {
                name: col(name) + F.sum(source).over(local_window)
                for name, source in sums.items()
            }
        )
        .select(*df.columns, *sums)
    )


def order_statistic(
    df: DataFrame,
    value: str,
    rank_fn: Callable[[Column], tuple[Column, Column]],
    group_by: Sequence[str],
) -> DataFrame:
    """Compute ``n_values`` and ``statistic``, the exact mean of the values at two 1-based ranks, per group.

    ``rank_fn`` maps ``n_values`` to the lower and upper rank. A histogram first locates the buckets containing
    those ranks, so only those buckets are sorted. ``df`` is scanned twice; nulls are ignored.
    """
    bucketed = df.filter(col(value).isNotNull()).select(
        *group_by, value, _log_bucket(col(value)).alias(_BUCKET_COL)
    )
    bucket_key = [*group_by, _BUCKET_COL]
    lower_rank, upper_rank = rank_fn(col("n_values"))

    def overlaps_rank_range(n_preceding: Column, count: Column) -> Column:
        return (n_preceding < upper_rank) & (n_preceding + count >= lower_rank)

    histogram = (
        bucketed.groupBy(*bucket_key)
        .agg(F.count("*").alias("_in_band"))
        .withColumn(
            "_below_band",
            F.sum("_in_band").over(_cumulative_window(group_by, [_BUCKET_COL]))
            - col("_in_band"),
        )
        .withColumn("n_values", F.sum("_in_band").over(Window.partitionBy(*group_by)))
    )
    target_buckets = LookupTable(
        histogram.filter(overlaps_rank_range(col("_below_band"), col("_in_band"))),
        bucket_key,
        uses="_in_band",
    )
    candidates = (
        bucketed
        if target_buckets.is_small
        else _prune_buckets(bucketed, target_buckets.table, group_by)
    )
    value_counts = (
        target_buckets.join(candidates, "inner")
        .groupBy(*bucket_key, "_below_band", "n_values", value)
        .count()
    )
    if target_buckets.table.filter(col("_in_band") > MAX_WINDOW_ROWS).isEmpty():
        cumulative_counts = value_counts.withColumn(
            "_reached", F.sum("count").over(_cumulative_window(bucket_key, [value]))
        )
    else:
        cumulative_counts = add_running_totals(
            value_counts, [value], {"_reached": "count"}, bucket_key
        )
    return (
        cumulative_counts.filter(
            overlaps_rank_range(
                col("_below_band") + col("_reached") - col("count"), col("count")
            )
        )
        .groupBy(*group_by, "n_values")
        .agg(avg(value).alias("statistic"))
    )


def middle_ranks(n_values: Column) -> tuple[Column, Column]:
    """Return the 1-based ranks of the two middle values. They are equal for an odd count."""
    return floor((n_values + 1) / 2), floor(n_values / 2) + 1


def exact_median(df: DataFrame, value: str, group_by: Sequence[str]) -> DataFrame:
    """Compute ``n_values`` and the exact ``median`` per group."""
    return order_statistic(df, value, middle_ranks, group_by).withColumnRenamed(
        "statistic", "median"
    )


def exact_percentile(
    df: DataFrame, value: str, percent: int, group_by: Sequence[str]
) -> DataFrame:
    """Compute ``n_values`` and the exact ``percentile`` per group, using the nearest-rank method."""

    def percentile_ranks(n_values: Column) -> tuple[Column, Column]:
        rank = ceil(n_values * percent / 100)
        return rank, rank

    return order_statistic(df, value, percentile_ranks, group_by).withColumnRenamed(
        "statistic", "percentile"
    )


def _log_bucket(value: Column) -> Column:
    """Map a value to a monotonic log-scale bucket about 3% wide. All doubles fit in fewer than 100,000 buckets."""
    magnitude = coalesce(log(F.abs(value)) + _LOG_OFFSET, lit(0.0))
    return floor(signum(value) * magnitude * _BUCKETS_PER_LOG_UNIT)


def _prune_buckets(
    bucketed: DataFrame, target_buckets: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """For the largest groups, drop rows outside the range of ``target_buckets``, without shuffling the rows.

    The remaining groups are not filtered, as each is too small to cause skew. Groups are joined by hash so that
    long keys do not inflate the broadcast; groups whose hashes collide share one wider range.
    """
    group_hash = xxhash64(struct(*group_by)).alias("_group")
    bucket_ranges = (
        target_buckets.groupBy(group_hash)
        .agg(
            F.min(_BUCKET_COL).alias("_lowest"),
            F.max(_BUCKET_COL).alias("_highest"),
            F.max("n_values").alias("_size"),
        )
        .orderBy(desc("_size"), "_group")
        .limit(MAX_BROADCAST_GROUPS)
    )
    return (
        bucketed.select("*", group_hash)
        .join(broadcast(bucket_ranges.drop("_size")), "_group", "left")
        .filter(
            col("_lowest").isNull()
            | col(_BUCKET_COL).between(col("_lowest"), col("_highest"))
        )
        .drop("_group", "_lowest", "_highest")
    )


def _cumulative_window(group_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _range_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _materialize_partitions(df: DataFrame) -> DataFrame:
    """Add partition and row IDs and materialize, as recomputing after executor loss could move partition boundaries."""
    return materialize(
        df.withColumns(
            {
                _PARTITION_COL: spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )


def _compute_partition_offsets(
    partitioned: DataFrame, group_by: Sequence[str]
) -> LookupTable:
    """Compute, per group and partition, the offset that converts a row ID to its position within the group."""
    partition_stats = partitioned.groupBy(*group_by, _PARTITION_COL).agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_start")
    )
    n_preceding = F.sum("_rows").over(
        _cumulative_window(group_by, [_PARTITION_COL])
    ) - col("_rows")
    offsets = partition_stats.select(
        *group_by,
        _PARTITION_COL,
        "_rows",
        (n_preceding - col("_start")).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(*group_by)).alias("group_size"),
    )
    return LookupTable(offsets, [*group_by, _PARTITION_COL], uses="_rows")


def _add_positions(partitioned: DataFrame, offsets: LookupTable) -> DataFrame:
    with_positions = offsets.join(partitioned, "inner").withColumn(
        "position", col("_place") + col("_offset")
    )
    return with_positions.drop("_place", "_offset", "_rows", _PARTITION_COL)
