"""Column expressions that read monitor text: lenient numbers and CSV fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal number, with white space around it: optional sign, digits with an optional
# point (or a point and digits), optional exponent. Anything else is not a number.
NUMBER_PATTERN = r"^[ \t\n\x0b\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0b\f\r]*\z"

# One CSV field: a double-quoted field (which may hold commas) or a run of
# non-comma characters, each preceded by a comma. The line gets one in front, so
# that no match is empty and an empty first field counts.
CSV_FIELD = r',("[^"]*"|[^,]*)'

BYTE_ORDER_MARK = "﻿"


# The white-space characters stripped from both ends of a field.
SPACE_CHARS = " \t\n\x0b\x0c\r"


def strip_space(c: Column | str) -> Column:
    return F.btrim(c, F.lit(SPACE_CHARS))


def finite_or_null(x: Column) -> Column:
    """NaN and infinities become NULL, the single missing-value marker."""
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x)


def parse_number(c: Column) -> Column:
    """Read monitor text as a double; junk, NaN and infinities give NULL."""
    x = F.regexp_extract(c, NUMBER_PATTERN, 1).try_cast("double")  # what doesn't match is empty, and so no number
    return F.nullif(F.nullif(x, F.lit(float("inf"))), F.lit(float("-inf")))


def csv_fields(line: Column) -> Column:
    """Split a CSV line at commas outside double quotes into an array."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """A double-quoted field loses its surrounding quotes."""
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def strip_line_end(line: Column) -> Column:
    """Drop the carriage return of CRLF line endings."""
    return F.regexp_replace(line, "\r$", "")


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or missing."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def null_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the denominator is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))
