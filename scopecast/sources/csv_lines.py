"""Line-by-line validation of incoming CSV files that may be malformed.

The input has one row per line: ``file_id``, ``input_name``, ``line_no`` (1-based) and ``line_text``. Lines are
parsed within their partitions and only headers are looked up, so one huge file parallelizes as well as many small ones.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    expr,
    posexplode,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from scopecast.functions.csv_text import clean_line, parse_field, split_fields
from scopecast.functions.sql_text import literal_array
from scopecast.operators.joins import LookupTable
from scopecast.schema import ENTITY_ID, SCHEMAS

ACCEPTED_STATUS = "ok"
# Rejection reasons in order of precedence. A line gets the first one that applies.
REJECTED_STATUSES = ("bad_header", "bad_shape", "bad_value", "no_id")
LINE_COLUMNS = ("file_id", "line_no", "input_name")

_INFERRED_TYPES = ("empty", "integer", "decimal", "text")


def validate_lines(lines: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Assign a ``status`` to every non-empty data line of the given tables, with typed fields for accepted lines.

    The result has the union of these tables' columns, plus ``line_text`` for rejected lines.
    """
    matched_table = coalesce(
        *[when(_header_matches_schema(name), name) for name in tables]
    )
    headers = _parse_headers(lines).select("file_id", matched_table.alias("header_of"))
    selected_lines = lines.filter(col("input_name").isin(*tables))
    joined = LookupTable(headers, ["file_id"]).join(
        _parse_data_lines(selected_lines), keys=selected_lines
    )

    dtypes = {field.name: field.dataType for name in tables for field in SCHEMAS[name]}
    raw = joined.select(
        "*", *[_get_raw_field(name, tables).alias(f"{name}_text") for name in dtypes]
    )
    typed = raw.select(
        "*",
        *[
            parse_field(col(f"{name}_text"), dtype).alias(name)
            for name, dtype in dtypes.items()
        ],
    )

    parse_failures = [
        expr(f"{name}_text != '' AND {name} IS NULL")
        for name, dtype in dtypes.items()
        if dtype != StringType()
    ]
    n_columns = coalesce(
        *[when(_belongs_to_table(name), len(SCHEMAS[name])) for name in tables]
    )
    status = (
        when(~col("header_of").eqNullSafe(col("input_name")), "bad_header")
        .when(~array_size("fields").eqNullSafe(n_columns), "bad_shape")
        .when(reduce(or_, parse_failures), "bad_value")
        .when(col(ENTITY_ID).isNull(), "no_id")
        .otherwise(ACCEPTED_STATUS)
    )
    return typed.withColumn("status", status).selectExpr(
        *LINE_COLUMNS,
        "status",
        *[
            f"IF(status = '{ACCEPTED_STATUS}', {name}, NULL) AS {name}"
            for name in dtypes
        ],
        f"IF(status = '{ACCEPTED_STATUS}', NULL, line_text) AS line_text",
    )


def split_valid_and_rejected(
    validated: DataFrame, tables: Sequence[str]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the accepted rows per table, and the rejected lines with their location, reason and raw text."""
    is_accepted = col("status") == ACCEPTED_STATUS
    accepted = {
        name: validated.filter(is_accepted & _belongs_to_table(name)).select(
            *SCHEMAS[name].names
        )
        for name in tables
    }
    return accepted, validated.filter(~is_accepted).select(
        *LINE_COLUMNS, "status", "line_text"
    )


def count_by_status(validated: DataFrame) -> DataFrame:
    """Count each file's lines by status."""
    counts = [
        count_if(col("status") == status).alias(f"n_{status}")
        for status in (ACCEPTED_STATUS, *REJECTED_STATUSES)
    ]
    return validated.groupBy("file_id", "input_name").agg(*counts)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count the empty, integer, decimal and text fields per file and column, and infer a type that fits them all.

    Every line whose field count matches the header is counted, except repeated header lines.
    """
    header_rows = _parse_headers(lines).withColumnRenamed("fields", "header")
    headers = LookupTable(header_rows.filter(col("header").isNotNull()), ["file_id"])
    is_data_row = (array_size("fields") == array_size("header")) & (
        col("fields") != col("header")
    )
    fields = headers.join(_parse_data_lines(lines), "inner").select(
        "file_id",
        posexplode(when(is_data_row, col("fields"))).alias("column_no", "field"),
    )
    count_cols = [f"n_{field_type}" for field_type in _INFERRED_TYPES]
    counts = (
        fields.select(
            "file_id", "column_no", _infer_field_type(col("field")).alias("kind")
        )
        .groupBy("file_id", "column_no")
        .agg(
            *[
                count_if(col("kind") == field_type).alias(f"n_{field_type}")
                for field_type in _INFERRED_TYPES
            ]
        )
    )
    inferred_type = (
        when(col("n_text") > 0, "string")
        .when(col("n_decimal") > 0, "double")
        .when(col("n_integer") > 0, "bigint")
        .otherwise("string")
    )
    return (
        headers.table.select(
            "file_id", posexplode("header").alias("column_no", "column_name")
        )
        .join(counts, ["file_id", "column_no"], "left")
        .fillna(0, count_cols)
        .withColumn("inferred_type", inferred_type)
    )


def _add_fields(lines: DataFrame) -> DataFrame:
    cleaned = lines.withColumn(
        "content", clean_line(col("line_text"), col("line_no") == 1)
    )
    return (
        cleaned.filter(col("content") != "")
        .withColumn("fields", split_fields(col("content")))
        .drop("content")
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    return _add_fields(lines.filter(col("line_no") == 1)).select("file_id", "fields")


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    return _add_fields(lines.filter(col("line_no") > 1))


def _belongs_to_table(table: str) -> Column:
    return col("input_name") == table


def _header_matches_schema(table: str) -> Column:
    return col("fields") == literal_array(SCHEMAS[table].names, "string")


def _get_raw_field(column: str, tables: Sequence[str]) -> Column:
    """Return the raw text of ``column``, using its position in the schema of the line's table."""
    table_columns = {table: SCHEMAS[table].names for table in tables}
    cases = [
        f"WHEN '{table}' THEN {names.index(column)}"
        for table, names in table_columns.items()
        if column in names
    ]
    return expr(f"get(fields, CASE input_name {' '.join(cases)} END)")


def _infer_field_type(field: Column) -> Column:
    return (
        when(field == "", "empty")
        .when(parse_field(field, LongType()).isNotNull(), "integer")
        .when(parse_field(field, DoubleType()).isNotNull(), "decimal")
        .otherwise("text")
    )
