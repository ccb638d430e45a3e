"""Row-level expressions for cleaning and converting values."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    rint,
    signum,
    translate,
    unix_micros,
    when,
)

from scopecast.functions.sql_text import column

UNKNOWN = "unknown"
MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000

# Doubles of this magnitude or greater cannot represent a fractional part.
_MAX_EXACT_HALF = 2**52
# Space, tab, carriage return, line feed and no-break space.
_PADDING = " \t\r\n\xa0"


def finite_or_null(value: str | Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column(value)) < float("inf"), column(value))


def positive_or_null(value: str | Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return when(column(value) > 0, column(value))


def non_negative(value: str | Column) -> Column:
    """Return the value if it is non-negative, otherwise null."""
    return when(column(value) >= 0, column(value))


def round_for_comparison(value: str | Column, decimals: int = 9) -> Column:
    """Round off floating-point error that depends on summation order, so that equal sums compare equal."""
    number, scale = column(value), 10.0**decimals
    # Spark's built-in ``round`` converts through a decimal string, which is much slower.
    rounded = signum(number) * floor(F.abs(number) * scale + 0.5) / scale
    return when(F.abs(number) < _MAX_EXACT_HALF / scale, rounded).otherwise(number)


def fill_unknown(code: str | Column) -> Column:
    """Replace a null or empty code with ``'unknown'``."""
    return when(column(code) != "", column(code)).otherwise(UNKNOWN)


def normalize_label(label: str | Column) -> Column:
    """Trim a free-text label and lowercase its ASCII letters. Null or blank labels become ``'unknown'``."""
    return fill_unknown(
        translate(btrim(column(label), lit(_PADDING)), ascii_uppercase, ascii_lowercase)
    )


def utc_date(timestamp: str | Column) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    micros = unix_micros(column(timestamp))
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date(rint(midnight_micros / MICROS_PER_DAY).cast("int"))
