"""Versioned storage with atomic commits, so that an interrupted job never exposes partial results.

Every write goes to a new numbered directory, such as ``v00000003``, and is committed once that directory has a
``_complete.json``. Readers use the latest committed version. Nothing is overwritten or deleted, so a failed
run cannot corrupt an earlier result. Each path supports a single writer at a time.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, struct
from pyspark.sql.types import StructType

from scopecast.operators.joins import LookupTable
from scopecast.operators.small import create_small_df
from scopecast.sources import storage

COMMIT_MARKER = "_complete.json"
# Compact a table's newer parts once it has more than this many, to bound the cost of reading it.
MAX_PARTS = 16

_VERSION_PATTERN = re.compile(r"v[0-9]{8}")


class Version(NamedTuple):
    """A committed version's number, directory and commit metadata."""

    number: int
    folder: str
    notes: dict


@contextmanager
def new_version(spark: SparkSession, path: str, **notes) -> Iterator[str]:
    """Yield a new version directory, and commit it with ``notes`` as metadata if the block succeeds."""
    number = max(_list_version_numbers(spark, path), default=0) + 1
    version_dir = _get_version_dir(path, number)
    yield version_dir
    storage.write_json(spark, f"{version_dir}/{COMMIT_MARKER}", notes)


def commit_metadata(spark: SparkSession, path: str, **notes) -> None:
    """Commit a metadata-only version."""
    with new_version(spark, path, **notes):
        pass


def iter_committed_versions(
    spark: SparkSession, path: str, below: float = math.inf
) -> Iterator[Version]:
    """Yield committed versions, newest first. ``below`` is an exclusive upper bound on the version number."""
    for number in sorted(
        (number for number in _list_version_numbers(spark, path) if number < below),
        reverse=True,
    ):
        marker = f"{_get_version_dir(path, number)}/{COMMIT_MARKER}"
        if storage.exists(spark, marker):
            yield Version(
                number, _get_version_dir(path, number), storage.read_json(spark, marker)
            )


def get_latest_version(spark: SparkSession, path: str) -> Version:
    """Return the latest committed version. Raises ``FileNotFoundError`` if there is none."""
    for version in iter_committed_versions(spark, path):
        return version
    raise FileNotFoundError(f"Nothing complete has been saved at {path}.")


def get_latest_metadata(spark: SparkSession, path: str) -> dict:
    """Return the latest committed version's metadata, or an empty dict if there is none."""
    return next((version.notes for version in iter_committed_versions(spark, path)), {})


class VersionedTable:
    """A merge-on-read Parquet table that supports replace, append and, if it has a key, upsert.

    An upsert writes only the changed rows, so its cost scales with the change rather than the table.
    Reads deduplicate by key, keeping the greatest row by ``newest_by`` and breaking ties by latest write. Small parts
    are compacted periodically, and a large part is rewritten only once the newer ones total half its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        newest_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.newest_by = newest_by

    @property
    def notes(self) -> dict:
        """The latest commit's metadata; empty before the first write."""
        return get_latest_metadata(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.notes)

    def replace(self, df: DataFrame, **notes) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, whole=True, **notes)

    def append(self, df: DataFrame, **notes) -> None:
        """Append rows, then compact if the table has more than ``MAX_PARTS`` parts."""
        self._write(df, whole=False, **notes)
        parts = self._parts()
        if len(parts) > MAX_PARTS:
            to_merge = self._worth_merging(parts)
            self._write(
                self._read(to_merge),
                whole=to_merge == parts,
                since=_get_min_version(to_merge[-1]),
                **notes,
            )

    def upsert(self, changes: DataFrame, **notes) -> None:
        """Insert or replace rows by key. ``changes`` must have at most one row per key."""
        if not self.key:
            raise ValueError("Only a table with a key can be upserted into.")
        self.append(changes, **notes)

    def news_in(self, incoming: DataFrame) -> LookupTable:
        """Return incoming rows that have a new key or are newer by ``newest_by``. Expects one row per key."""
        if not self.exists():
            return LookupTable(incoming, self.key)
        keys = LookupTable(incoming.select(*self.key), self.key)
        sort_key = struct(*self.key, *self.newest_by)
        stored = keys.prune(self.read().select(*self.key, sort_key.alias("_stored")))
        joined = incoming.join(stored, list(self.key), "left")
        changes = joined.filter(col("_stored").isNull() | (sort_key > col("_stored")))
        return LookupTable(changes.select(*incoming.columns), self.key)

    def read(self) -> DataFrame:
        """Read a snapshot of the table as of the latest commit. Later writes do not affect the result."""
        return self._read(self._parts())

    def superseded(self) -> list[str]:
        """Return obsolete version directories. They are safe to delete once all earlier reads have finished."""
        active_numbers = {part.number for part in self._parts()}
        inactive_numbers = sorted(
            set(_list_version_numbers(self.spark, self.path)) - active_numbers
        )
        return [
            _get_version_dir(self.path, number)
            for number in inactive_numbers
            if number < max(active_numbers)
        ]

    def _read(self, parts: Sequence[Version]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(parts[0].notes["schema"]))
        if len(parts) == 1 or not self.key:
            return reader.parquet(*[part.folder for part in parts])
        *deltas, base = [
            reader.parquet(part.folder).withColumn("_version", lit(part.number))
            for part in parts
        ]
        changes = reduce(DataFrame.unionByName, deltas)
        # As long as the changed keys can be broadcast, unmatched rows in the base part are never shuffled.
        matched, unmatched = LookupTable(
            changes.select(*self.key).distinct(), self.key
        ).split(base)
        newest_first = Window.partitionBy(*self.key).orderBy(
            *map(desc, [*self.newest_by, "_version"])
        )
        latest = (
            changes.unionByName(matched)
            .withColumn("_age", row_number().over(newest_first))
            .filter("_age = 1")
        )
        return latest.drop("_age").unionByName(unmatched).drop("_version")

    def _write(self, df: DataFrame, **notes) -> None:
        with new_version(
            self.spark, self.path, schema=df.schema.jsonValue(), **notes
        ) as version_dir:
            df.write.parquet(version_dir)

    def _parts(self) -> list[Version]:
        """Return the versions in the current snapshot, newest first, excluding those compacted into a later one."""
        parts = [get_latest_version(self.spark, self.path)]
        while not parts[-1].notes["whole"]:
            previous = next(
                iter_committed_versions(
                    self.spark, self.path, below=_get_min_version(parts[-1])
                ),
                None,
            )
            if previous is None:
                break
            parts.append(previous)
        return parts

    def _worth_merging(self, parts: list[Version]) -> list[Version]:
        """Select parts to compact: the newer half, then older parts while each is at most twice the selected size."""
        sizes = [storage.get_size_bytes(self.spark, part.folder) for part in parts]
        count = len(parts) // 2 + 1
        while count < len(parts) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        return parts[:count]


def save_table(df: DataFrame, path: str, **notes) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path)
    table.replace(df, **notes)
    return table.read()


def save_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, path: str, **notes
) -> DataFrame:
    """Replace the table at ``path`` with a few local rows and read it back. Rebalances to avoid one file per row."""
    return save_table(
        create_small_df(spark, rows, schema).hint("rebalance"), path, **notes
    )


def _get_min_version(part: Version) -> int:
    """Return the oldest version number whose rows are included in ``part``."""
    return part.notes.get("since", part.number)


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    return [
        int(name[1:])
        for name in storage.list_dir(spark, path)
        if _VERSION_PATTERN.fullmatch(name)
    ]


def _get_version_dir(path: str, number: int) -> str:
    return f"{path}/v{number:08d}"
