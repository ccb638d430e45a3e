"""Features derived from a company's sector mix.

All features build on ``sector_totals``, which aggregates to at most one row per company and sector. Downstream
steps can therefore group or window by company regardless of skew in the raw data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    desc,
    lead,
    log,
    row_number,
    sort_array,
    struct,
    when,
)

from scopecast.functions.sql_text import literal_array
from scopecast.functions.values import round_for_comparison
from scopecast.operators.aggregation import collect_by_key
from scopecast.operators.columns import stack
from scopecast.operators.encoding import collect_distinct_values
from scopecast.schema import ENTITY_ID

LEVELS = (1, 2)
LEVEL = "nace_level"
SECTOR = "sector_code"
WEIGHT = "weight"


def code_column(level: int) -> str:
    """Return the name of the sector code column for a NACE level."""
    return f"nace_level_{level}_code"


def sector_totals(sectors: DataFrame, levels: Sequence[int] = LEVELS) -> DataFrame:
    """Sum positive shares into ``revenue_share`` per company, level and sector."""
    valid_df = sectors.filter(f"{ENTITY_ID} IS NOT NULL AND revenue_pct > 0")
    codes_by_level = {level: {SECTOR: col(code_column(level))} for level in levels}
    return (
        stack(valid_df, [ENTITY_ID, "revenue_pct"], LEVEL, codes_by_level)
        .filter(col(SECTOR).isNotNull())
        .groupBy(ENTITY_ID, LEVEL, SECTOR)
        .agg(F.sum("revenue_pct").alias("revenue_share"))
    )


def sector_weights(sectors: DataFrame, levels: Sequence[int] = LEVELS) -> DataFrame:
    """Return ``sector_totals`` with a ``weight`` column, normalized to sum to 1 per company and level."""
    company_total = F.sum("revenue_share").over(Window.partitionBy(ENTITY_ID, LEVEL))
    return _repartition_by_company(sector_totals(sectors, levels)).withColumn(
        WEIGHT, col("revenue_share") / company_total
    )


def dominant_sectors(sectors: DataFrame, levels: Sequence[int] = LEVELS) -> DataFrame:
    """Return the top sector by share per company and level. Ties resolve to the lowest code and set ``is_tied``."""
    rank_window = Window.partitionBy(ENTITY_ID, LEVEL).orderBy(
        desc("revenue_share"), SECTOR
    )
    next_share = lead("revenue_share").over(rank_window)
    return (
        _repartition_by_company(sector_totals(sectors, levels))
        .withColumn("revenue_share", round_for_comparison("revenue_share"))
        .withColumns({"place": row_number().over(rank_window), "runner_up": next_share})
        .filter("place = 1")
        .selectExpr(
            ENTITY_ID,
            LEVEL,
            SECTOR,
            "revenue_share",
            "revenue_share <=> runner_up AS is_tied",
        )
    )


def main_sector(sectors: DataFrame, level: int, output_col: str = SECTOR) -> DataFrame:
    """Return each company's dominant sector code at ``level`` as ``output_col``."""
    return dominant_sectors(sectors, [level]).select(
        ENTITY_ID, col(SECTOR).alias(output_col)
    )


def herfindahl() -> Column:
    """Return the Herfindahl index (sum of squared weights): 1 for a single sector, lower for diversified revenue."""
    return F.sum(col(WEIGHT) * col(WEIGHT)).alias("herfindahl")


def diversification(sectors: DataFrame, levels: Sequence[int] = LEVELS) -> DataFrame:
    """Compute ``n_sectors``, ``herfindahl`` and ``entropy`` from the sector weights per company and level."""
    entropy = 0.0 - F.sum(col(WEIGHT) * log(WEIGHT))
    return (
        sector_weights(sectors, levels)
        .groupBy(ENTITY_ID, LEVEL)
        .agg(count("*").alias("n_sectors"), herfindahl(), entropy.alias("entropy"))
    )


def sector_mixes(
    sectors: DataFrame, level: int, codes: Sequence[str] | None = None
) -> tuple[DataFrame, list[str]]:
    """Return each company's sector weights as a sparse vector ``mix``, along with the sector codes in index order.

    ``codes`` defaults to all codes in the table. Sectors not in ``codes`` are omitted from the vectors.
    """
    codes = (
        sorted(*collect_distinct_values([(sectors, code_column(level))]))
        if codes is None
        else list(codes)
    )
    position = (array_position(literal_array(codes, "string"), col(SECTOR)) - 1).cast(
        "int"
    )
    entries = collect_list(
        when(
            position >= 0,
            struct(position.alias("position"), col(WEIGHT).alias("value")),
        )
    )
    vectors = collect_by_key(
        sector_weights(sectors, [level]), ENTITY_ID, {"mix": entries}
    )
    return vectors.withColumn("mix", sort_array("mix")), codes


def _repartition_by_company(totals: DataFrame) -> DataFrame:
    """Repartition by entity ID only, so windows over company and level share a shuffle with joins on company."""
    return totals.repartition(ENTITY_ID)
