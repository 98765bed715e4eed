"""Scalar column expressions.

All helpers return `Column` objects built from built-in functions, so they
stay inside whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A document date counts only in ISO form, optionally with a time of day.
_ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"

# Separator between origin and destination in a lane label.
LANE_ARROW = " → "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN means missing: turn it into null so comparisons treat it as absent."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def missing_as_zero(c) -> Column:
    """Null or NaN becomes 0."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def floor_at_zero(c) -> Column:
    """Negative values become 0; nulls stay null."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def clamp(c, low: float | Column, high: float | Column) -> Column:
    """Clamp to [low, high] keeping nulls (unlike `least`/`greatest`)."""
    c = _col(c)
    low, high = (x if isinstance(x, Column) else F.lit(float(x)) for x in (low, high))
    return F.when(c < low, low).when(c > high, high).otherwise(c)


def own_key_if_missing(key, *columns) -> Column:
    """A text join key; rows without one get a key that matches nothing and spreads them over all tasks."""
    return F.coalesce(_col(key), F.concat(F.lit("\0"), F.xxhash64(*columns).cast("string")))


def lane(origin="Origin", destination="Destination") -> Column:
    """Directed lane label; a missing city is written as the text 'nan'."""
    return F.concat(
        F.coalesce(_col(origin), F.lit("nan")),
        F.lit(LANE_ARROW),
        F.coalesce(_col(destination), F.lit("nan")),
    )


def parse_document_time(c) -> Column:
    """Parse `yyyy-MM-dd[ HH:mm:ss]` (after trimming) into TIMESTAMP_NTZ.

    Anything else — day-first dates, junk, impossible dates such as
    2024-13-45 or a 60th second — is null.  No time zone is involved.
    """
    t = F.trim(_col(c))
    has_time = F.length(t) == 19
    hour = F.when(has_time, F.substring(t, 12, 2).try_cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, F.substring(t, 15, 2).try_cast("int")).otherwise(F.lit(0))
    second = F.when(has_time, F.substring(t, 18, 2).try_cast("int")).otherwise(F.lit(0))
    made = F.try_make_timestamp_ntz(
        F.substring(t, 1, 4).try_cast("int"),
        F.substring(t, 6, 2).try_cast("int"),
        F.substring(t, 9, 2).try_cast("int"),
        hour,
        minute,
        second,
    )
    return F.when(t.rlike(_ISO_DATE_TIME) & (second < 60), made)


def whole_days_between(start, end) -> Column:
    """Whole 24-hour periods from start to end; 0 when unknown or negative."""
    days = F.timestamp_diff("DAY", _col(start), _col(end))
    return F.greatest(F.coalesce(days, F.lit(0)), F.lit(0)).cast("double")


def truncated_integer_text(c) -> Column:
    """The value truncated toward zero, written without separators."""
    return _col(c).cast("long").cast("string")


def python_round_text(c, digits: int = 2) -> Column:
    """Text of Python's `round(x, digits)`: at least one decimal, no trailing zeros.

    `format_number` with a pattern rounds half-even on the exact binary value,
    which is how Python's `round` behaves (2.675 gives 2.67).
    """
    pattern = "0.0" + "#" * max(digits - 1, 0)
    return F.call_function("format_number", _col(c), F.lit(pattern))


def thousands(c) -> Column:
    """Integer part with thousands commas, e.g. 1,234,567."""
    return F.format_number(_col(c).cast("long"), 0)


def rounded_like_python(c, digits: int = 1) -> Column:
    """Python's `round(x, digits)` as a double (binary-exact half-even)."""
    return F.regexp_replace(F.format_number(_col(c), digits), ",", "").cast("double")
