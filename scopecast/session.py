"""Spark session setup and checkpointing of intermediate results to a shared directory."""

import math
import posixpath
import re
import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A few consecutive jobs generate more classes than the default codegen cache of 100 entries holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state grows with the number of companies, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("scopecast").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local_mode(spark) and not spark.sparkContext.getConf().contains(
        PARTITIONS_SETTING
    ):
        spark.conf.set(PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session falls back on a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="scopecast-")
    # The SparkContext reads the setting only at startup, but it may have been set on the session later.
    if posixpath.normpath(urlsplit(checkpoint_dir).path) not in (
        sc.getCheckpointDir() or ""
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", spark.conf.get(BROADCAST_SETTING).strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def materialize(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss.

    All partitions are preserved, even empty ones. With ``rows_per_task``, they are coalesced for downstream reads.
    """
    get_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    return (
        coalesce_partitions(checkpointed, checkpointed.count() / rows_per_task)
        if rows_per_task
        else checkpointed
    )


def coalesce_partitions(df: DataFrame, n_partitions: float) -> DataFrame:
    """Coalesce ``df`` to ``n_partitions``, with a minimum of two so downstream steps do not all run in one task."""
    return df.coalesce(max(2, math.ceil(n_partitions)))


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``action`` to every item in a thread pool, so that independent Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
