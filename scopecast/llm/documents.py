"""Corpus table schemas and the document, text and word definitions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Words are delimited by ASCII whitespace, the same bytes that ``bytes.split`` splits on.
WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def row_key(*extra_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text`` and ``extra_cols``.

    The key matches results back to their source rows even when ids are null or duplicated.
    """
    return struct(col("doc_id"), xxhash64("text", *extra_cols).alias("content")).alias(
        "row_key"
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep one row per ``row_key``, nesting the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(key, struct("*").alias("row")).dropDuplicates(["row_key"])


def filter_by_row_keys(docs: DataFrame, selected_rows: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``row_key`` appears in ``selected_rows``, deduplicated by that key."""
    selected_keys = selected_rows.select("row_key").hint("merge")
    return (
        deduplicate_by_key(docs, row_key())
        .join(selected_keys, "row_key", "left_semi")
        .select("row.*")
    )
