"""Scalar column functions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  Epoch arithmetic is done on integers and on
``timestamp_ntz`` values, which makes results independent of the session's
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: str | Column, to_type: str) -> Column:
    """Cast that gives NULL instead of an error when a value does not convert."""
    return _col(c).try_cast(to_type)


def epoch_ms_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a whole-second UTC ``timestamp_ntz`` (fraction dropped)."""
    seconds = F.floor(_col(ms) / F.lit(1000))
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))


def epoch_ms_to_hour_start(ms: str | Column) -> Column:
    """Start of the UTC hour holding an epoch-millisecond instant, as ``timestamp_ntz``."""
    hours = F.floor(_col(ms) / F.lit(3_600_000))
    return F.timestamp_add("HOUR", hours, F.expr(_EPOCH_NTZ))


def epoch_ms_to_hour_of_day(ms: str | Column) -> Column:
    """UTC hour of day (0-23) of an epoch-millisecond instant."""
    return F.pmod(F.floor(_col(ms) / F.lit(3_600_000)), F.lit(24)).cast("int")


def epoch_ms_to_date(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(86_400_000)).cast("int"))


def date_parts(ts: str | Column) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, year and weekday (Sunday = 0) as integers."""
    t = _col(ts)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "week": F.weekofyear(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "weekday": (F.dayofweek(t) - 1).cast("int"),
    }


def date_key(d: str | Column) -> Column:
    """Integer key ``yyyymmdd`` of a date, e.g. 20170215."""
    t = _col(d)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def is_weekend(d: str | Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)


def event_flag(c: str | Column, value: str) -> Column:
    """1 when the column equals ``value`` exactly, else 0 (NULL gives 0)."""
    return F.when(_col(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def is_digits(c: str | Column) -> Column:
    """True for a non-empty string of ASCII digits."""
    return F.coalesce(_col(c).rlike("^[0-9]+$"), F.lit(False))


# A decimal number as text: sign, integer digits, fraction digits, exponent; blanks around.
_NUMBER = r"^\s*([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\s*$"


def decimal_number(text: str | Column) -> Column:
    """Text to double, NULL unless it is a plain decimal number.

    A cast alone also takes type suffixes, so it would read ``'12.5d'`` as 12.5.
    """
    return F.when(_col(text).rlike(_NUMBER), try_cast(F.trim(_col(text)), "double"))


def whole_number(text: str | Column, to_type: str = "bigint") -> Column:
    """Text to an integer type, NULL when it is not a whole number in range.

    Accepts signs, surrounding blanks, fractions of zero and exponents, so
    ``'1793491234567.0'`` and ``'1.79349E+12'`` convert while ``'1.5'``,
    ``'3e-158'`` and ``''`` do not.  Wholeness is decided on the digits
    themselves: the digits left after moving the decimal point by the
    exponent must all be zeros, so no rounding can make a fraction whole.
    """
    t = _col(text)
    sign, int_digits, frac_digits, exponent = (F.regexp_extract(t, _NUMBER, i) for i in (1, 2, 3, 4))
    digits = F.concat(int_digits, frac_digits)
    shift = F.when(exponent == "", F.lit(0)).otherwise(try_cast(exponent, "int"))
    point = F.length(int_digits) + shift
    after_point = F.when(point >= 0, digits.substr(point + 1, F.length(digits))).otherwise(digits)
    integer = F.when(point > 0, F.rpad(digits, point, "0")).otherwise(F.lit("0"))
    whole = t.rlike(_NUMBER) & (F.length(digits) > 0) & (F.regexp_replace(after_point, "0", "") == "")
    return F.when(whole, try_cast(F.concat(sign, integer), to_type))


def play_id(session_id: str | Column, start_time: str | Column) -> Column:
    """Hex MD5 of the session id's digits followed by the start time as text."""
    return F.md5(F.concat(_col(session_id).cast("string"),
                          F.date_format(_col(start_time), "yyyy-MM-dd HH:mm:ss")))


def cents(amount: str | Column, precision: int = 18) -> Column:
    """Money rounded half up to cents, as an exact decimal."""
    return F.round(_col(amount), 2).cast(f"decimal({precision},2)")
