"""Read delivered CSV lines from ``deliveries/<input name>/``, falling back to the ``csv_lines`` table.

Every file is read regardless of extension, and compressed files are decompressed; non-CSV files are quarantined.
To be ignored while its upload is in progress, a file's name must start with a dot or an underscore.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, substring_index, xxhash64
from pyspark.sql.streaming import DataStreamReader

from scopecast.operators.ranking import add_presorted_row_numbers
from scopecast.schema import CSV_LINES
from scopecast.sources import storage
from scopecast.sources.inputs import create_file_stream_reader, read_table, stream_table

DELIVERIES_DIR = "deliveries"


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered lines with the ``csv_lines`` schema."""
    if _has_deliveries_dir(spark, data_dir):
        return add_line_numbers(_read_file_lines(spark.read, data_dir))
    return read_table(spark, data_dir, CSV_LINES)


def stream_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream delivered lines without splitting a file across batches. Pass each batch to ``add_line_numbers``."""
    if _has_deliveries_dir(spark, data_dir):
        return _read_file_lines(create_file_stream_reader(spark), data_dir)
    # A delivery may span several of the table's files, so the batch size must be unlimited.
    return stream_table(spark, data_dir, CSV_LINES, files_per_batch=None)


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` column if it is missing. Large files are still read in parallel."""
    if "line_no" in lines.columns:
        return lines
    numbered = add_presorted_row_numbers(lines, ["file_id"], piece="block_start")
    return numbered.select(
        "file_id", "input_name", (col("position") + 1).alias("line_no"), "line_text"
    )


def _has_deliveries_dir(spark: SparkSession, data_dir: str) -> bool:
    return storage.exists(spark, f"{data_dir}/{DELIVERIES_DIR}")


def _read_file_lines(
    reader: DataFrameReader | DataStreamReader, data_dir: str
) -> DataFrame:
    """Read one row per line. ``file_id`` is the ``xxhash64`` of ``<input name>/<file name>``."""
    lines = reader.text(
        f"{data_dir}/{DELIVERIES_DIR}", lineSep="\n", recursiveFileLookup=True
    )
    relative_path = substring_index("_metadata.file_path", f"/{DELIVERIES_DIR}/", -1)
    return lines.select(
        xxhash64(relative_path).alias("file_id"),
        substring_index(relative_path, "/", 1).alias("input_name"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )
