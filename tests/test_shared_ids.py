"""Ids on two members' lists, looked up where the lists lie."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from amicus.operators.events import mutual_friends_in
from tests.helpers import rows


def test_only_pairs_are_shuffled(spark):
    pairs = spark.createDataFrame([(a, b) for a, b in combinations(range(12), 2)], "user_a long, user_b long")
    plan = mutual_friends_in(pairs)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
