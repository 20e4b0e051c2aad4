"""Strict conversion of landing text into typed values.

Raw landing files carry numbers and times as text. These helpers accept only
well-formed text and turn everything else into NULL, so a malformed value never
fails a job and never sneaks through as a wrong number. Each is a plain
``Column`` expression (regex gate, then ``try_cast``), so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional sign, digits with an optional '.' point and optional exponent,
# or the special values NaN / Infinity; outer spaces allowed.
DECIMAL_PATTERN = r"^ *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *\z"

# Optional sign and digits; outer spaces allowed. Range is checked by the cast.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"

# ISO date, or ISO date-time with a space or 'T' separator, optional fraction
# and optional zone offset; outer spaces allowed. Impossible dates are caught
# by the cast itself.
TIMESTAMP_PATTERN = (
    r"^ *[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)? *\z"
)


def _text(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_decimal_text(col: Column | str) -> Column:
    """True when the text is a valid decimal number."""
    return _text(col).rlike(DECIMAL_PATTERN)


def is_integer_text(col: Column | str) -> Column:
    """True when the text is an integer that fits in 32 bits."""
    c = _text(col)
    return c.rlike(INTEGER_PATTERN) & c.try_cast(T.IntegerType()).isNotNull()


def is_timestamp_text(col: Column | str) -> Column:
    """True when the text is an ISO date or date-time that names a real instant."""
    c = _text(col)
    return c.rlike(TIMESTAMP_PATTERN) & c.try_cast(T.TimestampType()).isNotNull()


def parse_decimal(col: Column | str) -> Column:
    """Decimal text to double; anything else to NULL."""
    c = _text(col)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(T.DoubleType()))


def parse_integer(col: Column | str) -> Column:
    """Integer text to int; fractions, junk and 32-bit overflow to NULL."""
    c = _text(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(T.IntegerType()))


def parse_timestamp(col: Column | str) -> Column:
    """ISO date or date-time text to timestamp (offsets shifted to the session zone)."""
    c = _text(col)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast(T.TimestampType()))


def convert(col: Column | str, source: T.DataType, target: T.DataType) -> Column:
    """Convert a column to ``target``: strictly from text, by ``try_cast`` otherwise."""
    c = _text(col)
    if isinstance(source, T.StringType):
        if isinstance(target, T.DoubleType):
            return parse_decimal(c)
        if isinstance(target, T.IntegerType):
            return parse_integer(c)
        if isinstance(target, T.TimestampType):
            return parse_timestamp(c)
    return c.try_cast(target)
