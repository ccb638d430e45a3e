"""Streaming aggregations that maintain running totals and latest values.

They accept arbitrarily late data, so they have no watermark, and their state grows with the number of
companies or filings. Spark partially aggregates each batch by key before shuffling it to the state store.
"""

from pyspark.sql import DataFrame, SparkSession

from scopecast.features.activities import activity_totals
from scopecast.features.filings import (
    daily_filing_counts,
    latest_filings,
    without_redeliveries,
)
from scopecast.schema import ACTIVITIES, ADJUSTMENT, ENTITY_ID, FILINGS
from scopecast.sources.inputs import stream_table
from scopecast.sources.storage import resolve_output_dir
from scopecast.streaming.runner import upsert_stream


def stream_activity_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each company's net adjustment, benefit and penalty totals as activity rows arrive."""
    activities = stream_table(spark, data_dir, ACTIVITIES)
    totals = activity_totals(
        activities, "n_rows", ADJUSTMENT, "benefit_total", "penalty_total"
    )
    return upsert_stream(
        totals, f"{resolve_output_dir(spark, output_dir)}/activity_totals", [ENTITY_ID]
    )


def stream_latest_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each company's latest filing from a feed with late, duplicate and withdrawn filings."""
    latest = latest_filings(
        without_redeliveries(stream_table(spark, data_dir, FILINGS))
    )
    return upsert_stream(
        latest, f"{resolve_output_dir(spark, output_dir)}/latest_filings", [ENTITY_ID]
    )


def stream_filing_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the filings feed by counting late, withdrawn and incomplete filings per filing date and region."""
    counts = daily_filing_counts(stream_table(spark, data_dir, FILINGS))
    return upsert_stream(
        counts,
        f"{resolve_output_dir(spark, output_dir)}/filing_counts",
        ["filed_day", "region_code"],
    )
