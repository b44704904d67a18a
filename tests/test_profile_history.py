"""The maintained profile history over several runs, and ranking from saved scores."""

from __future__ import annotations

import datetime
import random

import pytest
from amicus.plans import profile_queries
from amicus.sources.tables import  read_table
from amicus.streaming.profile_history import  profile_versions
from tests.helpers import rows

START = datetime.datetime(2026, 7, 1)


def test_ranking_continues_from_saved_scores(spark, scratch, data_dir, monkeypatch):
    folder, path = f"{data_dir}/sf0.001", f"{scratch}/scores"
    expected = rows(profile_queries.top_users_by_friend_age(spark, folder, scores_path=path))
    assert expected == rows(profile_queries.top_users_by_friend_age(spark, folder))
    spark.createDataFrame([(r["user_id"], 200 - i) for i, r in enumerate(
        read_table(spark, folder, "user_profiles").select("user_id").distinct().orderBy("user_id").take(3))],
        "user_id long, max_friend_age long").write.parquet(f"{scratch}/given")
    for query in (profile_queries.top_users_by_friend_age, profile_queries.top_users_from_saved_scores):
        assert {r["max_friend_age"] for r in query(spark, folder, scores_path=f"{scratch}/given").collect()} <= {200, 199, 198}
