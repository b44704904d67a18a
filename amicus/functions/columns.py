"""Column-level building blocks, all evaluated inside the JVM by built-in functions.

Nothing here calls Python per row: each helper returns a ``Column`` that whole-stage code
generation can compile together with the surrounding projection or filter.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A member id in text: decimal digits only (leading zeros allowed); the value must fit BIGINT.
DECIMAL_DIGITS = r"^[0-9]+$"
# A readable birth date: month/day/four-digit year, one or two digits for month and day.
BIRTH_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
BIRTH_DATE_FORMAT = "M/d/yyyy"
DAYS_PER_YEAR = 365


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_id(text: Column | str) -> Column:
    """True when ``text`` is all decimal digits and its value fits a signed 64-bit integer."""
    t = _col(text)
    return F.coalesce(t.rlike(DECIMAL_DIGITS) & t.try_cast("bigint").isNotNull(), F.lit(False))


def parse_id(text: Column | str) -> Column:
    """The id as BIGINT, or null when the text is not a decimal id.

    ``try_cast`` keeps ANSI mode from raising when Catalyst evaluates the cast ahead of the
    filter that would have removed a bad row.
    """
    t = _col(text)
    return F.when(t.rlike(DECIMAL_DIGITS), t.try_cast("bigint"))


def as_of_date(as_of: str | _dt.date | Column | None) -> Column:
    """The reference date of an age computation; ``None`` means today (fixed once per query)."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("date")


def birth_date(dob: Column | str) -> Column:
    """Parse a typed birth date: trimmed ``M/d/yyyy``; impossible or other shapes give null."""
    d = F.trim(_col(dob))
    return F.when(d.rlike(BIRTH_DATE_SHAPE), F.try_to_date(d, BIRTH_DATE_FORMAT))


def age_years(born: Column | str, as_of: str | _dt.date | Column | None = None) -> Column:
    """Whole 365-day years from ``born`` to ``as_of``, truncated toward zero; null stays null."""
    days = F.datediff(as_of_date(as_of), _col(born))
    return (days / F.lit(DAYS_PER_YEAR)).cast("bigint")


def norm_state(state: Column | str) -> Column:
    """State code trimmed and upper-cased; empty becomes null."""
    s = F.upper(F.trim(_col(state)))
    return F.when(s != "", s)


def event_kind(event_type: Column | str) -> Column:
    """Normalised event or edit kind: trimmed and lower-cased."""
    return F.lower(F.trim(_col(event_type)))


def pair_label(a: Column | str, b: Column | str) -> Column:
    """``a , b``: the pair key as the report files print it."""
    return F.concat(_col(a).cast("string"), F.lit(" , "), _col(b).cast("string"))


def id_list_text(ids: Column | str, style: str) -> Column:
    """Render an id array: ``space`` puts a space after every id, ``comma`` joins with commas."""
    text_ids = F.transform(_col(ids), lambda x: x.cast("string"))
    if style == "space":
        return F.concat(F.array_join(text_ids, " "), F.when(F.size(text_ids) > 0, F.lit(" ")).otherwise(F.lit("")))
    if style == "comma":
        return F.array_join(text_ids, ",")
    raise ValueError(f"unknown id list style: {style}")


def profile_label(first: Column, last: Column, dob: Column) -> Column:
    """``[ First Last:dob ]`` with the stored text unchanged (null prints as empty)."""
    return F.concat(F.lit("[ "), F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")),
                    F.lit(":"), F.coalesce(dob, F.lit("")), F.lit(" ]"))


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding an instant, independent of the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
