"""The monthly network report against a count over every month's friendships."""

from __future__ import annotations

import collections
import datetime

import pytest
from amicus.operators.events import kept_events
from amicus.plans import event_queries
from amicus.sources.tables import read_table
from tests.helpers import rows


def groups(pairs: set[tuple[int, int]]) -> list[int]:
    """Sizes of the groups of members joined by chains of friends."""
    friends = collections.defaultdict(set)
    for a, b in pairs:
        friends[a].add(b)
        friends[b].add(a)
    sizes, seen = [], set()
    for start in friends:
        found, todo = 0, [start]
        while todo:
            member = todo.pop()
            if member not in seen:
                seen.add(member)
                found += 1
                todo += friends[member]
        if found:
            sizes.append(found)
    return sizes


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_report_counts_every_month(spark, data_dir, scratch, name):
    folder = f"{data_dir}/{name}"
    periods = rows(event_queries.friendship_history(spark, folder).selectExpr(
        "user_a", "user_b", "unix_micros(friends_from)", "unix_micros(friends_until)"))
    events = kept_events(read_table(spark, folder, "friend_events")).selectExpr("unix_seconds(event_time)").distinct()
    utc = datetime.timezone.utc
    months = sorted({datetime.datetime.fromtimestamp(r[0], utc).date().replace(day=1) for r in events.collect()})
    before = {(a, b) for a, b, begun, _ in periods if begun is None}
    want = []
    for month in months:
        following = (month + datetime.timedelta(days=31)).replace(day=1)
        end = int(datetime.datetime(following.year, following.month, 1, tzinfo=utc).timestamp()) * 1_000_000
        now = {(a, b) for a, b, begun, over in periods
               if (begun is None or begun < end) and (over is None or over >= end)}
        sizes = groups(now)
        want.append((month, len(now), sum(sizes), max(sizes, default=0), len(now - before), len(before - now)))
        before = now
    assert rows(event_queries.monthly_network_report_job(spark, folder, f"{scratch}/report")) == rows(want)
