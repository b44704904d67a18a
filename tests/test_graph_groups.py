"""Trusses, circles, closeness and similar lists against direct computations."""

from __future__ import annotations

import collections
import itertools
import random

import pytest
from amicus.operators.circles import circles, listing_circles
from amicus.operators.similar_lists import similar_friend_lists
from amicus.plans import graph_algorithms, graph_queries
from tests.conftest import duck_views

PAIRS = "user_a long, user_b long"
LISTS = "user_id long, friends array<long>"


def neighbours(pairs) -> dict[int, set[int]]:
    found = collections.defaultdict(set)
    for a, b in pairs:
        found[a].add(b)
        found[b].add(a)
    return found


def trusses(pairs) -> dict[tuple[int, int], int]:
    """By the definition: remove friendships in too few triangles until none is left."""
    left, result, k = set(pairs), {p: 2 for p in pairs}, 3
    while left:
        while True:
            friends = neighbours(left)
            weak = {(a, b) for a, b in left if len(friends[a] & friends[b]) < k - 2}
            if not weak:
                break
            left -= weak
        result |= {p: k for p in left}
        k += 1
    return result


def random_pairs(rng: random.Random, members: int, n: int) -> list[tuple[int, int]]:
    return sorted({tuple(sorted(rng.sample(range(members), 2))) for _ in range(n)})


def test_k_trusses_of_the_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pairs = duck_views(folder).execute(graph_queries.FRIENDSHIPS_SQL).fetchall()
    assert {tuple(r[:2]): r[2] for r in graph_algorithms.k_truss_numbers(spark, folder).collect()} == trusses(pairs)


def reachable(listings) -> dict[int, set[int]]:
    out = collections.defaultdict(set)
    for a, b in listings:
        out[a].add(b)
    result = {}
    for start in {x for e in listings for x in e}:
        seen, todo = {start}, [start]
        while todo:
            for y in out[todo.pop()] - seen:
                seen.add(y)
                todo.append(y)
        result[start] = seen
    return result


def direct_circles(listings) -> dict[int, int]:
    reach = reachable(listings)
    return {x: min(y for y in reach[x] if x in reach[y]) for x in reach}


@pytest.mark.parametrize("seed,members,n", [(1, 30, 40), (2, 30, 60), (3, 50, 70)])
def test_circles_match_reachability(spark, seed, members, n):
    rng = random.Random(seed)
    listings = [tuple(rng.sample(range(members), 2)) for _ in range(n)]
    lists = collections.defaultdict(list)
    for a, b in listings:
        lists[a].append(b)
    rows = [(a, [*b, None, a]) for a, b in lists.items()] + [(999, None)]
    got = {r["user_id"]: r["circle_id"] for r in listing_circles(spark.createDataFrame(rows, LISTS)).collect()}
    assert got == direct_circles(listings)


def test_long_circle_with_a_tail(spark):
    ring = [(i, (i + 1) % 15) for i in range(15)]
    listings = ring + [(14, 20), (20, 21), (21, 22), (30, 31), (31, 30), (3, 30)]
    got = {r["node"]: r["circle"] for r in circles(spark.createDataFrame(listings, "src long, dst long")).collect()}
    assert {x: c for x, c in direct_circles(listings).items() if x < 15 or x >= 30} == {x: c for x, c in got.items() if x < 15 or x >= 30}
    assert all(got.get(x, x) == x for x in (20, 21, 22))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_circles_of_the_tables(spark, data_dir, name):
    listings = duck_views(f"{data_dir}/{name}").execute(f"{graph_queries.FRIEND_EDGES_SQL} WHERE user_id <> friend_id").fetchall()
    got = graph_algorithms.listing_circles(spark, f"{data_dir}/{name}").collect()
    assert {r["user_id"]: r["circle_id"] for r in got} == direct_circles(listings)


def direct_closeness(pairs) -> dict[int, float]:
    friends, result = neighbours(pairs), {}
    for start in friends:
        distance, queue = {start: 0}, collections.deque([start])
        while queue:
            x = queue.popleft()
            for y in friends[x] - distance.keys():
                distance[y] = distance[x] + 1
                queue.append(y)
        result[start] = sum(1 / d for d in distance.values() if d)
    return result


def test_closeness_is_within_its_stated_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = direct_closeness(duck_views(folder).execute(graph_queries.FRIENDSHIPS_SQL).fetchall())
    got = {r["user_id"]: r["closeness"] for r in graph_algorithms.approx_closeness(spark, folder).collect()}
    assert got.keys() == exact.keys() and max(abs(got[x] / exact[x] - 1) for x in exact) < 0.08


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.6, 0.8, 1.0])
def test_similar_lists_match_comparing_all_members(spark, threshold):
    rng = random.Random(8)
    base = [rng.sample(range(40), rng.randrange(1, 12)) for _ in range(12)]
    # Near copies, members with one popular friend only, and lists with nulls and repeats.
    lists = [(i, rng.sample(base[i % 12], rng.randrange(1, len(base[i % 12]) + 1)) + rng.choice([[], [0], [None, 0, 0]])) for i in range(70)]
    lists += [(200 + i, [0, 300 + i]) for i in range(10)] + [(400, None), (401, []), (402, [0]), (403, [0])]
    sets = {i: {x for x in friends or [] if x is not None} for i, friends in lists}
    expected = {(a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
                for a, b in itertools.combinations(sorted(sets), 2)
                if sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-12}
    got = similar_friend_lists(spark.createDataFrame(lists, LISTS), threshold).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
