"""Queries over the friendship graph: listings, friendships, degrees and mutual friends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amicus.operators import graph, mutual
from amicus.plans.common import MOST_REQUESTED_PAIR_SQL, most_requested_pair
from amicus.sources.tables import read_table

# --- reference SQL building blocks (DuckDB) -------------------------------------------------
# Distinct directed listings and reciprocal pairs, shared by the statements below.
EDGES_CTE = """
edges AS (
  SELECT DISTINCT user_id, fid AS friend_id
  FROM (SELECT user_id, unnest(friends) AS fid FROM friend_lists) t
  WHERE fid IS NOT NULL
)"""
PAIRS_CTE = """
pairs AS (
  SELECT e1.user_id AS user_a, e1.friend_id AS user_b
  FROM edges e1 JOIN edges e2 ON e1.user_id = e2.friend_id AND e1.friend_id = e2.user_id
  WHERE e1.user_id < e1.friend_id
)"""
DEGREES_CTE = """
deg AS (
  SELECT u AS user_id, count(*) AS friends
  FROM (SELECT user_a AS u FROM pairs UNION ALL SELECT user_b FROM pairs) t
  GROUP BY u
)"""

FRIEND_EDGES_SQL = f"WITH {EDGES_CTE} SELECT user_id, friend_id FROM edges"

FRIENDSHIPS_SQL = f"WITH {EDGES_CTE}, {PAIRS_CTE} SELECT user_a, user_b FROM pairs"

ONE_SIDED_FRIENDSHIPS_SQL = f"""
WITH {EDGES_CTE}
SELECT e.user_id, e.friend_id,
       e.friend_id IN (SELECT user_id FROM friend_lists) AS friend_has_list
FROM edges e
WHERE e.user_id <> e.friend_id
  AND NOT EXISTS (SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)
"""

FRIEND_DEGREES_SQL = f"""
WITH {EDGES_CTE}, {PAIRS_CTE}, {DEGREES_CTE},
owners AS (SELECT DISTINCT user_id FROM friend_lists),
sizes AS (SELECT user_id, count(*) AS listed FROM edges GROUP BY user_id)
SELECT o.user_id, coalesce(d.friends, 0)::BIGINT AS friends, coalesce(s.listed, 0)::BIGINT AS listed
FROM owners o LEFT JOIN deg d USING (user_id) LEFT JOIN sizes s USING (user_id)
"""

DEGREE_DISTRIBUTION_SQL = f"""
WITH {EDGES_CTE}, {PAIRS_CTE}, {DEGREES_CTE},
owners AS (SELECT DISTINCT user_id FROM friend_lists)
SELECT coalesce(d.friends, 0)::BIGINT AS degree, count(*)::BIGINT AS members
FROM owners o LEFT JOIN deg d USING (user_id)
GROUP BY 1
"""

DANGLING_FRIEND_REFERENCES_SQL = f"""
WITH {EDGES_CTE},
known AS (SELECT user_id FROM friend_lists UNION SELECT user_id FROM user_profiles)
SELECT user_id, friend_id FROM edges
WHERE friend_id NOT IN (SELECT user_id FROM known)
"""

USERS_WITHOUT_FRIENDS_SQL = f"""
WITH {EDGES_CTE}, {PAIRS_CTE}, {DEGREES_CTE},
sizes AS (SELECT user_id, count(*) AS listed FROM edges GROUP BY user_id)
SELECT p.user_id,
       p.user_id IN (SELECT user_id FROM friend_lists) AS has_list,
       coalesce(s.listed, 0)::BIGINT AS listed
FROM (SELECT DISTINCT user_id FROM user_profiles) p
LEFT JOIN sizes s USING (user_id)
WHERE p.user_id NOT IN (SELECT user_id FROM deg)
"""

TOP_USERS_BY_DEGREE_SQL = f"""
WITH {EDGES_CTE}, {PAIRS_CTE}, {DEGREES_CTE}
SELECT row_number() OVER (ORDER BY friends DESC, user_id)::BIGINT AS rank, user_id, friends::BIGINT AS friends
FROM deg ORDER BY friends DESC, user_id LIMIT 20
"""

# Mutual friends as a three-way join of listings: no arrays, no shared logic with the plan.
MUTUAL_FRIENDS_SQL = f"""
WITH {EDGES_CTE}, {PAIRS_CTE}
SELECT p.user_a, p.user_b, list_sort(list(x.friend_id)) AS mutual
FROM pairs p
JOIN edges x ON x.user_id = p.user_a
JOIN edges y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
GROUP BY p.user_a, p.user_b
"""

MUTUAL_FRIEND_COUNTS_SQL = f"""
WITH {EDGES_CTE}, {PAIRS_CTE},
c AS (
  SELECT p.user_a, p.user_b, count(*) AS n
  FROM pairs p
  JOIN edges x ON x.user_id = p.user_a
  JOIN edges y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
  GROUP BY 1, 2
)
SELECT p.user_a, p.user_b, coalesce(c.n, 0)::BIGINT AS mutual_count
FROM pairs p LEFT JOIN c USING (user_a, user_b)
"""

TOP_PAIRS_BY_MUTUAL_FRIENDS_SQL = f"""
WITH counted AS ({MUTUAL_FRIEND_COUNTS_SQL})
SELECT row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b)::BIGINT AS rank,
       user_a, user_b, mutual_count
FROM counted ORDER BY mutual_count DESC, user_a, user_b LIMIT 100
"""

MUTUAL_FRIENDS_OF_PAIR_SQL = f"""
WITH target AS ({MOST_REQUESTED_PAIR_SQL}),
all_pairs AS ({MUTUAL_FRIENDS_SQL})
SELECT m.* FROM all_pairs m JOIN target t ON m.user_a = t.a AND m.user_b = t.b
"""

MUTUAL_FRIEND_PROFILES_SQL = f"""
WITH target AS ({MOST_REQUESTED_PAIR_SQL}),
{EDGES_CTE}, {PAIRS_CTE},
cur AS (SELECT * FROM user_profiles QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1)
SELECT p.user_a, p.user_b,
       list_sort(list({{'user_id': c.user_id, 'first_name': c.first_name, 'last_name': c.last_name, 'dob': c.dob}})) AS mutual
FROM pairs p
JOIN target t ON p.user_a = t.a AND p.user_b = t.b
JOIN edges x ON x.user_id = p.user_a
JOIN edges y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
JOIN cur c ON c.user_id = x.friend_id
GROUP BY p.user_a, p.user_b
"""

MUTUAL_FRIENDS_FOR_REQUESTS_SQL = f"""
WITH all_pairs AS ({MUTUAL_FRIENDS_SQL})
SELECT r.request_id, m.user_a, m.user_b, m.mutual
FROM pair_requests r
JOIN all_pairs m ON m.user_a = least(r.user_a, r.user_b) AND m.user_b = greatest(r.user_a, r.user_b)
WHERE r.user_b IS NOT NULL AND r.user_a <> r.user_b
"""

MUTUAL_FRIEND_PROFILES_FOR_REQUESTS_SQL = f"""
WITH {EDGES_CTE}, {PAIRS_CTE},
cur AS (SELECT * FROM user_profiles QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1),
answers AS (
  SELECT p.user_a, p.user_b,
         list_sort(list({{'user_id': c.user_id, 'first_name': c.first_name, 'last_name': c.last_name, 'dob': c.dob}})) AS mutual
  FROM pairs p
  JOIN edges x ON x.user_id = p.user_a
  JOIN edges y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
  JOIN cur c ON c.user_id = x.friend_id
  GROUP BY p.user_a, p.user_b
)
SELECT r.request_id, m.user_a, m.user_b, m.mutual
FROM pair_requests r
JOIN answers m ON m.user_a = least(r.user_a, r.user_b) AND m.user_b = greatest(r.user_a, r.user_b)
WHERE r.user_b IS NOT NULL AND r.user_a <> r.user_b
"""


def _lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "friend_lists")


def friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directed listings."""
    return graph.friend_edges(_lists(spark, folder))


def friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Each reciprocal friendship once."""
    return graph.friend_pairs(_lists(spark, folder))


def one_sided_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Listings the listed member does not return."""
    return graph.one_sided(_lists(spark, folder))


def friend_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Friends and list size per list owner."""
    return graph.friend_degrees(_lists(spark, folder))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Members per number of friends."""
    return graph.degree_distribution(_lists(spark, folder))


def dangling_friend_references(spark: SparkSession, folder: str) -> DataFrame:
    """Listed ids that name no known member."""
    return graph.dangling_references(_lists(spark, folder), read_table(spark, folder, "user_profiles"))


def users_without_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Members with a profile but no reciprocal friendship."""
    return graph.users_without_friends(_lists(spark, folder), read_table(spark, folder, "user_profiles"))


def top_users_by_degree(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The hubs: the k members with the most friends."""
    return graph.top_by_degree(_lists(spark, folder), k)


def mutual_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual friends of every friend pair."""
    return mutual.mutual_friends(_lists(spark, folder))


def mutual_friend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shared ids for every friend pair."""
    return mutual.mutual_friend_counts(_lists(spark, folder))


def top_pairs_by_mutual_friends(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k friend pairs sharing the most ids."""
    return mutual.top_pairs_by_mutual_friends(_lists(spark, folder), k)


def mutual_friends_of_pair(spark: SparkSession, folder: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """Mutual friends of one pair; without ``a``/``b``, the most requested pair."""
    if a is None or b is None:
        a, b = most_requested_pair(spark, folder)
    return mutual.mutual_friends_of_pair(_lists(spark, folder), a, b)


def mutual_friend_profiles(spark: SparkSession, folder: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """Profiles of one pair's mutual friends; without ``a``/``b``, the most requested pair."""
    if a is None or b is None:
        a, b = most_requested_pair(spark, folder)
    return mutual.mutual_friend_profiles(_lists(spark, folder), read_table(spark, folder, "user_profiles"), a, b)


def mutual_friends_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual friends for every logged pair request."""
    return mutual.mutual_friends_for_requests(_lists(spark, folder), read_table(spark, folder, "pair_requests"))


def mutual_friend_profiles_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual-friend profiles for every logged pair request."""
    return mutual.mutual_friend_profiles_for_requests(
        _lists(spark, folder), read_table(spark, folder, "user_profiles"), read_table(spark, folder, "pair_requests"))
