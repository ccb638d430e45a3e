"""Read and write well-formed CSV files with a header row. For malformed files, see ``csv_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180, with text preserved verbatim. Only an empty field is null: "NA" is a region code.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    **DIALECT,
    "mode": "FAILFAST",
    "enforceSchema": False,
    # With column pruning, Spark would validate only the header names a query uses and skip the field count check.
    "columnPruning": False,
    # Python and C representations. Java's "NaN" and "Infinity" are parsed regardless.
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, failing fast on a wrong header or field count, or a bad value in a queried column.

    Without a schema the types are inferred in an extra pass, which turns a code such as ``01`` into 1.
    ``multiline`` allows line breaks inside quoted fields, but makes files non-splittable (one task per file).
    """
    reader = spark.read.options(**READ_OPTIONS, multiLine=multiline)
    return (
        reader.csv(path, inferSchema=True)
        if schema is None
        else reader.csv(path, schema=schema)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, with empty fields for nulls and numbers at full precision."""
    df.write.options(**DIALECT, emptyValue="").csv(path)
