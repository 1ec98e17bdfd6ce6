"""Column expressions shared by the transforms.

The archive keeps many numbers as text, with ``\\N`` standing for a missing value. These helpers
parse such text strictly with built-in expressions (no Python UDFs), returning NULL for anything
that does not match, so they stay inside whole-stage codegen and never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The archive's text placeholder for a missing value: a backslash and a capital N.
PLACEHOLDER = "\\N"

_WHOLE = r"^[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_LAP_TIME = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"
_CLOCK = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """Text read as a whole number: digits only, surrounding spaces and leading zeros allowed.

    ``'\\N'``, letters, signs and decimals such as ``'1.0'`` give NULL, as does a value too
    large for INT.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_WHOLE), t.try_cast("int"))


def digits_value(c: Column | str) -> Column:
    """Text made only of digits read as BIGINT; anything else is NULL."""
    t = _col(c)
    return F.when(t.rlike(_WHOLE), t.try_cast("bigint"))


def decimal_value(c: Column | str) -> Column:
    """Text read as a decimal number such as ``'212.5'``; ``'\\N'`` and other text give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def exact_sum(c: Column | str) -> Column:
    """Sum of recorded scores that does not depend on the order of the rows.

    Adding doubles in another order can change the last digits, which would break joins and
    ranks on the total. Scores are therefore summed as decimals with eight places.
    """
    return F.sum(_col(c).try_cast("decimal(18,8)")).cast("double")


def lap_time_ms(c: Column | str) -> Column:
    """A ``m:ss.SSS`` time as milliseconds (INT); any other text, empty or NULL gives NULL."""
    t = _col(c)
    minutes = F.regexp_extract(t, _LAP_TIME, 1).try_cast("int")
    seconds = F.regexp_extract(t, _LAP_TIME, 2).try_cast("int")
    millis = F.regexp_extract(t, _LAP_TIME, 3).try_cast("int")
    return F.when(t.rlike(_LAP_TIME), minutes * 60000 + seconds * 1000 + millis)


def iso_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as DATE; ``'\\N'``, impossible dates and other text give NULL."""
    t = _col(c)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def start_timestamp(date: Column | str, time: Column | str) -> Column:
    """A race's start: the date and an exact ``HH:mm:ss`` time in the session time zone.

    NULL (never midnight) when the date is NULL or the time is ``'\\N'``, ``'14:00'`` or invalid.
    """
    d, t = _col(date), _col(time)
    text = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), t)
    return F.when(t.rlike(_CLOCK), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def full_name(name: Column | str) -> Column:
    """``forename surname`` exactly as stored; NULL when the struct or either part is NULL."""
    n = _col(name)
    return F.concat(n.getField("forename"), F.lit(" "), n.getField("surname"))


def is_text(c: Column | str, value: str) -> Column:
    """Exact text comparison that is false, not NULL, for a NULL input."""
    return F.coalesce(_col(c) == F.lit(value), F.lit(False))
