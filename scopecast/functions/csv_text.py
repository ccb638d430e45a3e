"""Expressions for strict CSV line splitting and numeric parsing.

``from_csv`` accepts stray quotes and padded numbers and does not report why it rejects a line, which is needed to
quarantine bad records. The patterns use possessive quantifiers, so matching is linear in the line length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType

from scopecast.functions.values import finite_or_null

_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE = rf"\A(?>{_FIELD})(?:,(?>{_FIELD}))*+\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BYTE_ORDER_MARK = "\ufeff"


def clean_line(text: Column, is_first_line: Column) -> Column:
    """Strip one trailing carriage return and, on a file's first line, the byte-order mark."""
    start = when(is_first_line & text.startswith(_BYTE_ORDER_MARK), 1).otherwise(0)
    end = length(text) - when(text.endswith("\r"), 1).otherwise(0)
    return text.substr(start + 1, end - start)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields per RFC 4180. Return null if the quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE), transform(raw_fields, _unquote)
    )


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. Empty fields and malformed, padded or out-of-range numbers become null."""
    if data_type == StringType():
        return when(field != "", field)
    if data_type == DoubleType():
        return when(field.rlike(_DECIMAL), finite_or_null(field.try_cast(data_type)))
    return when(field.rlike(_INTEGER), field.try_cast(data_type))


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
