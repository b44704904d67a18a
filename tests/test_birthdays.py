"""Birthdays over the turn of the year and around 29 February."""

from __future__ import annotations

import datetime

import pytest

from amicus.operators.profiles import upcoming_birthdays
from amicus.sources.tables import PROFILE_FIELDS, SCHEMAS


def birthdays(spark, first_day: str, days: int, *dobs: str | None) -> dict:
    rows = [(i, "Ann", "Lee", *["-"] * (len(PROFILE_FIELDS) - 3), dob, i) for i, dob in enumerate(dobs)]  # made-up members
    found = upcoming_birthdays(spark.createDataFrame(rows, SCHEMAS["user_profiles"]), first_day, days).collect()
    assert len({r["user_id"] for r in found}) == len(found)
    return {r["user_id"]: (r["birthday"], r["turns"]) for r in found}


def test_birthdays_across_new_year_and_leap_days(spark):
    day = datetime.date
    dobs = ["12/30/1990", " 1/2/2000 ", "01/04/1980", "2/29/1996", None, "02/30/1990", "12/31/2026"]
    assert birthdays(spark, "2026-12-28", 7, *dobs) == {0: (day(2026, 12, 30), 36), 1: (day(2027, 1, 2), 27)}
    assert birthdays(spark, "2027-02-26", 7, *dobs) == {3: (day(2027, 3, 1), 31)}
    assert birthdays(spark, "2028-02-26", 7, *dobs) == {3: (day(2028, 2, 29), 32)}
    year = birthdays(spark, "2026-12-28", 365, *dobs)
    assert set(year) == {0, 1, 2, 3} and year[3] == (day(2027, 3, 1), 31)
    with pytest.raises(ValueError):
        birthdays(spark, "2026-12-28", 366, *dobs)
