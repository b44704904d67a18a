"""The command-line runner knows every named query."""

from __future__ import annotations

from amicus.plans.run import registry


def test_registry_lists_the_named_queries():
    names = registry()
    assert len(names) == 83
    assert {"mutual_friends", "friend_age_ranking_report_job", "pagerank_scores", "friend_event_dedup"} <= set(names)
