"""Parse the string fields of an extract. Invalid values become null instead of raising an error.

Spark's casts accept more than the extract format allows (exponents, tabs, a bare year), so each
cast is guarded by a strict pattern. Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_AMOUNT_PATTERN = r"[+-]?[0-9]+(?:[.,][0-9]+)?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def looks_like_id(text: Column) -> Column:
    """Check whether `text` is one or more ASCII digits with an optional sign, ignoring range."""
    return _matches_pattern(text, _INTEGER_PATTERN)


def looks_like_amount(text: Column) -> Column:
    """Check whether `text` is a number of any size, with optional sign and decimal comma or dot."""
    return _matches_pattern(text, _AMOUNT_PATTERN)


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse a valid calendar date using the Spark pattern `date_format`, or yyyy-M-d by default."""
    if date_format:
        return F.try_to_date(F.trim(text), date_format)
    return F.when(_matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring leading zeros."""
    return F.when(looks_like_id(text), text.try_cast("long"))


def parse_amount(text: Column) -> Column:
    """An amount that fits decimal(10,2) once rounded half away from zero."""
    normalized = F.replace(text, F.lit(","), F.lit("."))
    return F.when(looks_like_amount(text), normalized.try_cast("decimal(10,2)"))
