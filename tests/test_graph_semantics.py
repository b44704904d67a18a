"""Hand-built graphs with the awkward cases: split and repeated rows, self-listings, nulls,
one-sided listings and unknown ids."""

from __future__ import annotations

import random
from pyspark.sql import types as T

from amicus.operators import ages
from amicus.sources.tables import SCHEMAS
from tests.helpers import rows

LISTS = SCHEMAS["friend_lists"]


def lists(spark, data):
    return spark.createDataFrame(data, LISTS)


def profiles(spark, data):
    cols = ["user_id", "first_name", "last_name", "address", "city", "state", "zipcode", "country",
            "username", "dob", "line_no"]
    full = [dict(zip(cols, r)) for r in data]
    return spark.createDataFrame([tuple(d.get(c) for c in cols) for d in full], SCHEMAS["user_profiles"])


def test_ages_follow_the_365_day_rule(spark):
    fl = lists(spark, [(1, [2, 3, 4, 5, 6])])
    prof = profiles(spark, [
        (2, None, None, None, None, None, None, None, None, " 1/2/2000 ", 1),  # padded, unpadded date
        (3, None, None, None, None, None, None, None, None, "02/30/1990", 2),  # impossible date
        (4, None, None, None, None, None, None, None, None, "1/1/19", 3),      # two-digit year
        (5, None, None, None, None, None, None, None, None, "12/31/1980x", 4), # trailing text
        (6, None, None, None, None, None, None, None, None, "4/11/2020", 5),   # 100 days in the future
    ])
    got = {r[0]: (r[1], r[2]) for r in rows(ages.member_ages(prof, "2020-01-01"))}
    # 7,304 days: 365-day years put the age at 20 a day before the 20th birthday.
    assert got[2][1] == 20 and got[3] == (None, 0) and got[4] == (None, 0) and got[5] == (None, 0)
    assert got[6][1] == 0
    assert rows(ages.max_friend_age(fl, prof, "2020-01-01")) == [(1, 20)]


def _random_symmetric(seed: int, n: int = 30, p: float = 0.2):
    rnd = random.Random(seed)
    edges = {(a, b) for a in range(1, n + 1) for b in range(a + 1, n + 1) if rnd.random() < p}
    adj = {u: set() for u in range(1, n + 1)}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    return edges, adj
