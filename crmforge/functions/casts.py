"""Validated casts from JSON text to typed columns.

Each cast returns a pair ``(value, valid)`` of columns. ``value`` is NULL
when the text does not cast; nothing here raises, so a cast can sit in any
plan position without the optimizer evaluating it on rows that a join later
rejects. Jobs that must fail on a bad value count the invalid rows they
keep (see ``require_valid``) instead of relying on an exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text spellings accepted as booleans, compared after trimming and lower-casing:
# true/false/yes/no and every prefix of them, on/off with the prefix 'of', 1/0.
# 'o' alone is ambiguous (on or off) and is not accepted.
TRUE_SPELLINGS = ("t", "tr", "tru", "true", "y", "ye", "yes", "on", "1")
FALSE_SPELLINGS = ("f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0")

# Whole-value patterns for the text forms of the other casts.
INT_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
DECIMAL_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
TIMESTAMP_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                     r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$")

DECIMAL_TYPE = "decimal(38,6)"


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def cast_boolean(text: Column) -> tuple[Column, Column]:
    """Boolean text (see ``TRUE_SPELLINGS``/``FALSE_SPELLINGS``) to a boolean."""
    t = F.lower(_strip(text))
    value = (F.when(t.isin(*TRUE_SPELLINGS), F.lit(True))
             .when(t.isin(*FALSE_SPELLINGS), F.lit(False)))
    return value, text.isNull() | value.isNotNull()


def cast_int(text: Column) -> tuple[Column, Column]:
    """Integer text (optional sign, digits, surrounding blanks) to a 32-bit int."""
    digits = F.regexp_extract(text, INT_PATTERN, 1)
    value = F.when(digits != "", digits.try_cast("int"))
    return value, text.isNull() | value.isNotNull()


def cast_decimal(text: Column) -> tuple[Column, Column]:
    """Number text to ``decimal(38,6)``, rounding half away from zero."""
    body = F.regexp_extract(text, DECIMAL_PATTERN, 1)
    value = F.when(body != "", body.try_cast(DECIMAL_TYPE))
    return value, text.isNull() | value.isNotNull()


def cast_timestamp(text: Column) -> tuple[Column, Column]:
    """ISO-8601 text with a ``Z`` or ``±hh:mm`` offset to a UTC instant."""
    ok = text.rlike(TIMESTAMP_PATTERN)
    value = F.when(ok, text.try_cast("timestamp"))
    return value, text.isNull() | value.isNotNull()


def require_valid(valid: Column, value: Column, message: Column | str) -> Column:
    """``value`` when ``valid``, else raise with ``message``.

    Use only on rows that are already known to be kept (after joins and
    filters are materialized), since the optimizer may move expressions.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(valid, value).otherwise(F.raise_error(msg))
