"""Read input tables stored in a data directory as ``<name>.parquet`` or ``<name>.csv``.

To use other file names, add a ``file_names.json`` that maps table names to them. The output directory of the
ingestion jobs, which has a versioned table under each name, is also a valid data directory.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64
from pyspark.sql.streaming import DataStreamReader

from scopecast.operators.columns import normalize_missing_values
from scopecast.schema import (
    ACTIVITIES,
    COMPANY_SET,
    GOALS,
    HOLDOUT,
    SCHEMAS,
    SECTORS,
    TRAIN,
    validate_schema,
)
from scopecast.sources import storage
from scopecast.sources.csv_files import READ_OPTIONS, read_csv
from scopecast.sources.versions import VersionedTable

FORMATS = ("parquet", "csv")
SAVED_TABLE_FORMAT = "saved table"
FILE_NAMES = "file_names.json"
# Process a backlog in batches of this many files, so that a crash does not lose hours of progress.
FILES_PER_BATCH = 10_000
# By default Spark ignores files over a week older than the newest one, which would drop late-arriving files.
_MAX_FILE_AGE = "36500d"


def find_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Return the path and format of a table, which may be a single file or a directory."""
    base_dir = data_dir.rstrip("/")
    for file_format in FORMATS:
        if storage.exists(spark, f"{base_dir}/{name}.{file_format}"):
            return f"{base_dir}/{name}.{file_format}", file_format
    if VersionedTable(spark, f"{base_dir}/{name}").exists():
        return f"{base_dir}/{name}", SAVED_TABLE_FORMAT
    if storage.exists(spark, f"{base_dir}/{FILE_NAMES}"):
        file_name = storage.read_json(spark, f"{base_dir}/{FILE_NAMES}").get(name, "")
        file_format = file_name.rpartition(".")[2]
        if file_format in FORMATS:
            return f"{base_dir}/{file_name}", file_format
    raise FileNotFoundError(
        f"{base_dir} holds no {name}.parquet or {name}.csv, and no {FILE_NAMES} names such a file."
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, multiline: bool = False
) -> DataFrame:
    """Read a table with its declared schema, leaving values exactly as stored."""
    path, file_format = find_table(spark, data_dir, name)
    if file_format == "csv":
        return read_csv(spark, path, SCHEMAS[name], multiline)
    return (
        VersionedTable(spark, path).read()
        if file_format == SAVED_TABLE_FORMAT
        else spark.read.schema(SCHEMAS[name]).parquet(path)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream with its declared schema. Files added later arrive as new rows."""
    path, file_format = find_table(spark, data_dir, name)
    if file_format == SAVED_TABLE_FORMAT:
        raise ValueError(
            f"{path} is a saved table; only plain files can be read as a stream."
        )
    reader = (
        create_file_stream_reader(spark, files_per_batch)
        .format(file_format)
        .schema(SCHEMAS[name])
    )
    if file_format == "csv":
        reader = reader.options(**READ_OPTIONS)
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    return reader.load(f"{path[:-1]}[{path[-1]}]")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that processes every file exactly once, regardless of modification time."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def validate_stored_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``SchemaError`` if a Parquet table's stored columns or types differ from the declared schema.

    CSV files are untyped; their headers and values are validated on every read.
    """
    path, file_format = find_table(spark, data_dir, name)
    if file_format != "csv":
        stored = (
            VersionedTable(spark, path).read()
            if file_format == SAVED_TABLE_FORMAT
            else spark.read.parquet(path)
        )
        validate_schema(name, stored.schema)


def fingerprint_tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only file metadata."""
    paths = [find_table(spark, data_dir, name)[0] for name in names]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    count, digest = files.agg(
        F.count("*"), F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()
    return f"{count}:{digest}"


class Inputs:
    """The five input tables, loaded lazily.

    The properties normalize empty strings and non-finite numbers to null; ``raw`` returns a table as stored.
    To use existing DataFrames, pass a dictionary's ``get`` method: ``Inputs({"train_companies": df, ...}.get)``.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.raw = load_table

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, multiline: bool = False
    ) -> "Inputs":
        """Create inputs from a data directory. ``multiline`` allows line breaks inside quoted CSV fields."""
        return cls(lambda name: read_table(spark, data_dir, name, multiline))

    def replacing(self, name: str, df: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the named table replaced by ``df``."""
        return Inputs(
            lambda requested_name: (
                df if requested_name == name else self.raw(requested_name)
            )
        )

    @cached_property
    def train(self) -> DataFrame:
        """Companies that report emissions."""
        return normalize_missing_values(self.raw(TRAIN))

    @cached_property
    def holdout(self) -> DataFrame:
        """Companies whose emissions are to be estimated."""
        return normalize_missing_values(self.raw(HOLDOUT))

    @cached_property
    def companies(self) -> DataFrame:
        """The union of train and holdout companies, labeled by ``company_set``. Holdout targets are null."""
        train = self.train.withColumn(COMPANY_SET, lit("train"))
        return train.unionByName(
            self.holdout.withColumn(COMPANY_SET, lit("holdout")),
            allowMissingColumns=True,
        )

    @cached_property
    def sectors(self) -> DataFrame:
        """Revenue shares by sector."""
        return normalize_missing_values(self.raw(SECTORS))

    @cached_property
    def positive_shares(self) -> DataFrame:
        """``sectors`` rows with a positive share. Filters on the raw column to allow predicate pushdown."""
        return normalize_missing_values(
            self.raw(SECTORS).filter(col("revenue_pct") > 0)
        )

    @cached_property
    def activities(self) -> DataFrame:
        """Activities that adjust a company's environmental score."""
        return normalize_missing_values(self.raw(ACTIVITIES))

    @cached_property
    def goals(self) -> DataFrame:
        """Development goals that companies have pledged."""
        return normalize_missing_values(self.raw(GOALS))
