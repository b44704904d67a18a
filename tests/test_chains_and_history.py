"""Chains between members against breadth-first search, and past friendships against a replay."""

from __future__ import annotations

import collections
import datetime
import random

import pytest

from amicus.operators import chains
from amicus.operators.chains import shortest_chains
from amicus.operators.ranking import number_in_group
from amicus.plans import graph_algorithms
from tests.conftest import duck_views
from tests.helpers import rows

PAIRS = "user_a long, user_b long"


def distances(friends: dict[int, set[int]], start: int) -> dict[int, int]:
    found, queue = {start: 0}, collections.deque([start])
    while queue:
        x = queue.popleft()
        for y in friends[x] - found.keys():
            found[y] = found[x] + 1
            queue.append(y)
    return found


def check_chains(pairs: set[tuple[int, int]], asked: list[tuple[int, int]], got: dict) -> None:
    friends = collections.defaultdict(set)
    for a, b in pairs:
        friends[a].add(b)
        friends[b].add(a)
    for a, b in asked:
        hops = distances(friends, a).get(b)
        if hops is None:
            assert got.get((a, b), (None, None)) == (None, None)
            continue
        assert got[a, b][0] == hops
        chain = got[a, b][1]
        assert len(set(chain)) == hops + 1 and (chain[0], chain[-1]) == (a, b)
        assert all(y in friends[x] for x, y in zip(chain, chain[1:]))


@pytest.mark.parametrize("seed,members,friendships", [(1, 40, 45), (2, 60, 200), (3, 30, 20)])
def test_chains_match_breadth_first_search(spark, seed, members, friendships):
    rng = random.Random(seed)
    pairs = {tuple(sorted(rng.sample(range(members), 2))) for _ in range(friendships)}
    pairs |= {(0, i) for i in range(1, members, 3)}  # one popular member
    asked = [tuple(sorted(rng.sample(range(members + 3), 2))) for _ in range(60)]
    found = shortest_chains(spark.createDataFrame(sorted(pairs), PAIRS), spark.createDataFrame(asked, PAIRS)).collect()
    assert len(found) == len({(r["user_a"], r["user_b"]) for r in found})
    check_chains(pairs, asked, {(r["user_a"], r["user_b"]): (r["hops"], r["chain"]) for r in found})


def test_long_chain_and_no_chain(spark):
    pairs = [(i, i + 1) for i in range(12)] + [(20, 21)]
    got = shortest_chains(spark.createDataFrame(pairs, PAIRS), spark.createDataFrame([(0, 12), (3, 20), (3, 99)], PAIRS)).collect()
    assert [tuple(r) for r in got] == [(0, 12, 12, list(range(13)))]
    assert shortest_chains(spark.createDataFrame(pairs, PAIRS), spark.createDataFrame([], PAIRS)).count() == 0


def test_answered_searches_are_not_carried_on(spark, monkeypatch):
    searches, write = [], chains.written

    def written(df):
        table = write(df)
        if {"source", "node", "friends"} <= set(table.columns):
            searches.append({r["source"] for r in table.select("source").distinct().collect()})
        return table

    monkeypatch.setattr(chains, "written", written)
    pairs = [(i, i + 1) for i in range(5)] + [(20, 21)]
    shortest_chains(spark.createDataFrame(pairs, PAIRS), spark.createDataFrame([(0, 5), (20, 21)], PAIRS)).collect()
    # Friends meet in the first round; only the other pair's searches go on.
    assert len(searches) > 3 and not any(found & {20, 21} for found in searches[2:])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_request_gets_a_shortest_chain(spark, data_dir, name):
    duck = duck_views(f"{data_dir}/{name}")
    from amicus.plans.graph_queries import FRIENDSHIPS_SQL
    pairs = set(duck.execute(FRIENDSHIPS_SQL).fetchall())
    asked = duck.execute("SELECT request_id, least(user_a, user_b), greatest(user_a, user_b) FROM pair_requests "
                         "WHERE user_b IS NOT NULL AND user_a <> user_b").fetchall()
    got = graph_algorithms.friend_chain_for_requests(spark, f"{data_dir}/{name}").collect()
    assert sorted((r["request_id"], r["user_a"], r["user_b"]) for r in got) == sorted(asked)
    check_chains(pairs, [(a, b) for _, a, b in asked], {(r["user_a"], r["user_b"]): (r["hops"], r["chain"]) for r in got})


START = datetime.datetime(2026, 7, 1)


def test_rows_of_a_hot_key_are_numbered_across_partitions(spark):
    data = [("hot", i) for i in range(500)] + [("a", 3), ("a", 1), ("z", 0)]
    got = number_in_group(spark.createDataFrame(data, "k string, v long"), "k", ["v"], "n").collect()
    assert {(r["k"], r["v"]): r["n"] for r in got} == {("hot", i): i + 1 for i in range(500)} | {("a", 1): 1, ("a", 3): 2, ("z", 0): 1}
