"""Physical plans: no Python evaluation or Cartesian product, filters reach the scan, and the
top-k reports use a bounded top-k operator."""

from __future__ import annotations

import pytest

from amicus.operators import ages
from amicus.plans import event_queries, graph_algorithms, graph_queries, profile_queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    graph_queries.mutual_friends, graph_queries.mutual_friend_counts, graph_queries.mutual_friends_for_requests,
    profile_queries.max_friend_age, profile_queries.top_users_by_friend_age_per_state,
    graph_algorithms.triangle_count, graph_algorithms.friend_recommendations,
    event_queries.late_friend_events, event_queries.approx_top_followed_users,
])
def test_no_python_or_cartesian(spark, data_dir, fn):
    plan = _plan(fn(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_pair_filter_reaches_scan(spark, data_dir):
    df = graph_queries.mutual_friends_of_pair(spark, f"{data_dir}/sf0.001", 1, 2)
    assert "PushedFilters: [In(user_id" in _plan(df) or "PushedFilters: [Or(" in _plan(df)


def test_top_k_is_bounded(spark, data_dir):
    from amicus.sources.tables import read_table
    folder = f"{data_dir}/sf0.001"
    scores = ages.max_friend_age(read_table(spark, folder, "friend_lists"), read_table(spark, folder, "user_profiles"), "2020-01-01")
    top = ages.top_users_by_friend_age(scores, read_table(spark, folder, "user_profiles"))
    assert "TakeOrderedAndProject" in _plan(top)


@pytest.mark.parametrize("fn", [profile_queries.top_users_by_friend_age_per_state, graph_algorithms.friend_recommendations])
def test_top_k_per_group_limits_before_the_shuffle(spark, data_dir, fn):
    assert "WindowGroupLimit" in _plan(fn(spark, f"{data_dir}/sf0.001"))


def test_profile_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(profile_queries.max_friend_age(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<user_id:bigint,dob:string,line_no:bigint>" in plan
