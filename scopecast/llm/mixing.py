"""Mix sources to target weights with pivotal sampling, using only DataFrame operations.

A source's target sets the sampling rate of its documents, e.g. 1.4 copies each. Every document gets the integer part.
Rounding the fractional parts independently would add random error to the total, so documents are processed in pairs:
expected word mass is randomly transferred from one to the other until one is fully selected or rejected (Deville and
Tillé, 1998). This preserves each document's expected value and the pair's total. The undecided document is then paired
with the next, first within a leaf of a reduction tree and then at each higher level, so no task has to hold more than
one node's share of a source.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scopecast.functions.hashing import SEED
from scopecast.functions.sql_text import literal_array
from scopecast.llm.documents import WORD_PATTERN, deduplicate_by_key, row_key
from scopecast.operators.joins import LookupTable
from scopecast.operators.ranking import add_row_numbers
from scopecast.session import PARTITIONS_SETTING, materialize

# Average number of documents per leaf of the reduction tree, and number of children per internal node.
FAN_IN = 128
# Rows with more copies than this are replicated across multiple tasks.
COPIES_PER_LANE = 10_000

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source (``None`` for null), falling back to ``default``."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(
            sources.withColumn("unnamed", col("source").isNull()), ["unnamed", "source"]
        )
        return numbered.select(
            *sources.columns,
            literal_array(weights)[col("position") % len(weights)].alias("weight"),
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = SEED,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    The word budget, ``share`` times the total word count, is allocated to sources by weight. Each source is capped at
    ``max_copies`` times its size, and the excess is redistributed to the others. Each output row has ``doc_id``,
    ``size`` in words, ``source_size``, the source's ``target``, the sampled word count ``taken``, ``copies``,
    ``source`` and ``row_key``. Each source's last undecided document is rounded to the nearest whole copy, so the
    source deviates from its target by at most half that document's size.

    The plan is deterministic for the same rows and seed, regardless of partitioning. A null source is treated as a
    regular source. Texts with no words and sources with a non-positive weight get zero copies.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    rows = _prepare_sampling_rows(docs, seed)
    source_sizes = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    sources = LookupTable(
        _with_word_targets(materialize(weight_fn(source_sizes)), share, max_copies),
        ["source"],
        uses="n_rows",
    )
    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    with_base_copies = sources.join(rows, "inner").withColumn(
        "whole", floor(sampling_rate)
    )
    undecided = with_base_copies.select(
        "source",
        pmod("luck", ceil(col("n_rows") / fan_in)).alias("node"),
        struct(
            "luck",
            "row",
            "size",
            ((sampling_rate - col("whole")) * col("size")).alias("mass"),
        ).alias("unit"),
    ).filter(col("unit.mass") > 0)
    n_leaves = math.ceil((sources.table.agg(F.max("n_rows")).first()[0] or 0) / fan_in)
    extra_copies = _pivotal_sample(undecided, n_leaves, fan_in).withColumn(
        "extra", lit(1)
    )
    return (
        with_base_copies.join(extra_copies.hint("merge"), "row", "left")
        .withColumn("copies", col("whole") + coalesce("extra", lit(0)))
        .withColumn("taken", col("copies") * col("size"))
        .select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "copies",
            "source",
            "row_key",
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count in ``plan``, preserving all columns."""
    copy_counts = materialize(
        plan.groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
    )
    selected_docs = deduplicate_by_key(docs, row_key("source")).join(
        copy_counts.hint("merge"), "row_key"
    )
    return _replicate_rows(selected_docs, _get_max_copies(copy_counts)).select("row.*")


def _prepare_sampling_rows(docs: DataFrame, seed: int) -> DataFrame:
    """Return each row's word count, a unique ``row`` id, and a seeded hash (``luck``) that differs across duplicates."""
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    doc_sizes = docs.select(row_key("source"), "source", word_count.alias("size"))
    distinct_rows = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("copies"))
    )
    sampling_columns = {
        "luck": xxhash64(lit(seed), "row_key", "occurrence"),
        "row": monotonically_increasing_id(),
    }
    return materialize(
        _replicate_rows(distinct_rows, _get_max_copies(distinct_rows))
        .withColumns(sampling_columns)
        .drop("occurrence")
    )


def _get_max_copies(rows: DataFrame) -> int:
    return rows.agg(F.max("copies")).first()[0] or 0


def _replicate_rows(rows: DataFrame, max_copies: int) -> DataFrame:
    """Repeat each row ``copies`` times, adding a one-based ``occurrence`` index."""
    chunks = rows.withColumn(
        "first", explode(sequence(lit(1), "copies", lit(COPIES_PER_LANE)))
    )
    if max_copies > COPIES_PER_LANE:
        # Chunks are small until exploded. Without an explicit count, AQE would coalesce them back into one partition.
        chunks = chunks.repartition(
            int(rows.sparkSession.conf.get(PARTITIONS_SETTING)), "row_key", "first"
        )
    chunk_end = least("copies", col("first") + COPIES_PER_LANE - 1)
    return chunks.withColumn("occurrence", explode(sequence("first", chunk_end))).drop(
        "first", "copies"
    )


def _with_word_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = when(weight > 0, max_copies * col("source_size")).otherwise(0)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            remaining_budget / F.sum(when(~is_capped, weight))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), words_per_weight * weight)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _pivotal_sample(undecided: DataFrame, n_nodes: int, fan_in: int) -> DataFrame:
    """Return the ``row`` id of each unit that is rounded up. A unit's inclusion probability is ``mass / size``."""
    selected_by_level = []
    while True:
        nodes = undecided.groupBy("source", "node").agg(
            sort_array(collect_list("unit")).alias("units")
        )
        outcomes = materialize(
            nodes.select(
                "source",
                "node",
                _run_pivotal_round(col("units"), len(selected_by_level)).alias(
                    "outcome"
                ),
            )
        )
        selected_by_level.append(
            outcomes.select(explode("outcome.winners").alias("row"))
        )
        undecided = outcomes.selectExpr(
            "source", f"node DIV {fan_in} AS node", "outcome.held AS unit"
        )
        if n_nodes <= 1:
            rounded_up = undecided.filter(
                2 * col("unit.mass") >= col("unit.size")
            ).select("unit.row")
            return reduce(DataFrame.union, [*selected_by_level, rounded_up])
        n_nodes = math.ceil(n_nodes / fan_in)


def _run_pivotal_round(units: Column, level: int) -> Column:
    """Reduce a node's units pairwise, returning the selected rows (``winners``) and one undecided unit (``held``)."""

    def apply_pivotal_step(state: Column, unit: Column) -> Column:
        pivot, selected = state["held"], state["winners"]
        total_mass = pivot["mass"] + unit["mass"]

        def transfer_mass(donor: Column, recipient: Column) -> Column:
            state_if_selected = _pivotal_state(
                donor,
                total_mass - recipient["size"],
                array_append(selected, recipient["row"]),
            )
            return when(total_mass >= recipient["size"], state_if_selected).otherwise(
                _pivotal_state(recipient, total_mass, selected)
            )

        # The pivot's mass moves to its upper or lower bound, with probabilities that preserve its expected value.
        max_mass = least(pivot["size"], total_mass)
        min_mass = greatest(lit(0.0), total_mass - unit["size"])
        uniform_draw = xxhash64(unit["luck"], lit(level)) / 2.0**64 + 0.5
        return when(
            uniform_draw * (max_mass - min_mass) < pivot["mass"] - min_mass,
            transfer_mass(unit, pivot),
        ).otherwise(transfer_mass(pivot, unit))

    initial_state = _pivotal_state(
        units[0], units[0]["mass"], array().cast("array<bigint>")
    )
    return aggregate(F.slice(units, 2, size(units)), initial_state, apply_pivotal_step)


def _pivotal_state(pivot: Column, mass: Column, selected: Column) -> Column:
    unit = struct(
        *[pivot[name].alias(name) for name in ("luck", "row", "size")],
        mass.alias("mass"),
    )
    return struct(unit.alias("held"), selected.alias("winners"))
