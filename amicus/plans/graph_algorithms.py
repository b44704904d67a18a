"""Graph-analysis queries: triangles and clustering, recommendations, reach, components,
distances, cores, PageRank, communities and sketch-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amicus.operators import algorithms, chains, circles, prediction, similar_lists, sketches, triangles
from amicus.operators.graph import friend_degrees, friend_pairs
from amicus.plans.common import REPORT_AS_OF, best_connected_member
from amicus.plans.graph_queries import DEGREES_CTE, EDGES_CTE, PAIRS_CTE
from amicus.sources.tables import read_table

# --- reference SQL (DuckDB) -----------------------------------------------------------------
TRIANGLES_CTE = """
tri AS (
  SELECT p1.user_a AS x, p1.user_b AS y, p2.user_b AS z
  FROM pairs p1 JOIN pairs p2 ON p1.user_b = p2.user_a
  JOIN pairs p3 ON p3.user_a = p1.user_a AND p3.user_b = p2.user_b
)"""
NEIGHBOURS_CTE = """
nb AS (SELECT user_a AS u, user_b AS v FROM pairs UNION ALL SELECT user_b, user_a FROM pairs)"""

TRIANGLE_COUNT_SQL = f"WITH {EDGES_CTE}, {PAIRS_CTE}, {TRIANGLES_CTE} SELECT count(*)::BIGINT AS triangles FROM tri"

TRIANGLES_PER_USER_SQL = f"""
WITH {EDGES_CTE}, {PAIRS_CTE}, {DEGREES_CTE}, {TRIANGLES_CTE},
corner AS (SELECT x AS u FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri)
SELECT d.user_id, (SELECT count(*) FROM corner c WHERE c.u = d.user_id)::BIGINT AS triangles FROM deg d
"""

CLUSTERING_COEFFICIENT_SQL = f"""
WITH per AS ({TRIANGLES_PER_USER_SQL}), {EDGES_CTE}, {PAIRS_CTE}, {DEGREES_CTE}
SELECT d.user_id, d.friends::BIGINT AS friends, p.triangles,
       (p.triangles / (d.friends * (d.friends - 1) / 2))::DOUBLE AS coefficient
FROM deg d JOIN per p USING (user_id) WHERE d.friends >= 2
"""

GLOBAL_CLUSTERING_COEFFICIENT_SQL = f"""
WITH {EDGES_CTE}, {PAIRS_CTE}, {DEGREES_CTE}, {TRIANGLES_CTE},
t AS (SELECT count(*)::BIGINT AS triangles FROM tri),
w AS (SELECT coalesce(sum(friends * (friends - 1) / 2), 0)::BIGINT AS triples FROM deg)
SELECT t.triangles, w.triples, CASE WHEN w.triples > 0 THEN 3 * t.triangles / w.triples END::DOUBLE AS transitivity
FROM t, w
"""

SIMILAR_FRIEND_LISTS_SQL = f"""
WITH {EDGES_CTE},
sizes AS (SELECT user_id, count(*) AS n FROM edges GROUP BY user_id),
shared AS (SELECT x.user_id AS a, y.user_id AS b, count(*) AS n
           FROM edges x JOIN edges y ON x.friend_id = y.friend_id AND x.user_id < y.user_id GROUP BY 1, 2)
SELECT a AS user_a, b AS user_b, s.n::BIGINT AS shared, s.n / (p.n + q.n - s.n) AS similarity
FROM shared s JOIN sizes p ON p.user_id = a JOIN sizes q ON q.user_id = b
WHERE 2 * s.n >= p.n + q.n - s.n
"""

FRIEND_RECOMMENDATIONS_SQL = f"""
WITH {EDGES_CTE}, {PAIRS_CTE}, {NEIGHBOURS_CTE},
c AS (
  SELECT x.u AS user_id, y.v AS candidate_id, count(*) AS n
  FROM nb x JOIN nb y ON x.v = y.u WHERE x.u <> y.v GROUP BY 1, 2
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, candidate_id)::BIGINT AS rank,
       candidate_id, n::BIGINT AS mutual_count
FROM c
WHERE n >= 2 AND NOT EXISTS (SELECT 1 FROM nb WHERE nb.u = c.user_id AND nb.v = c.candidate_id)
QUALIFY rank <= 10
"""

FRIENDS_OF_FRIENDS_COUNT_SQL = f"""
WITH {EDGES_CTE}, {PAIRS_CTE}, {NEIGHBOURS_CTE}, {DEGREES_CTE},
r AS (
  SELECT u, count(DISTINCT w) AS reach FROM (
    SELECT u, v AS w FROM nb
    UNION ALL
    SELECT x.u, y.v FROM nb x JOIN nb y ON x.v = y.u WHERE x.u <> y.v
  ) t GROUP BY u
)
SELECT d.user_id, d.friends::BIGINT AS friends, r.reach::BIGINT AS reach, (r.reach - d.friends)::BIGINT AS second_degree
FROM deg d JOIN r ON r.u = d.user_id
"""

CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {EDGES_CTE}, {PAIRS_CTE}, {NEIGHBOURS_CTE},
reach(u, w) AS (
  SELECT DISTINCT u, u FROM nb
  UNION
  SELECT r.u, n.v FROM reach r JOIN nb n ON n.u = r.w
)
SELECT u AS user_id, min(w) AS component_id FROM reach GROUP BY u
"""

HOP_DISTANCE_FROM_USER_SQL = f"""
WITH RECURSIVE {EDGES_CTE}, {PAIRS_CTE}, {NEIGHBOURS_CTE}, {DEGREES_CTE},
src AS (SELECT user_id FROM deg ORDER BY friends DESC, user_id LIMIT 1),
bfs(u, h) AS (
  SELECT user_id, 0 FROM src
  UNION
  SELECT n.v, b.h + 1 FROM bfs b JOIN nb n ON n.u = b.u WHERE b.h < 32
)
SELECT u AS user_id, min(h)::BIGINT AS hops FROM bfs GROUP BY u
"""


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return friend_pairs(read_table(spark, folder, "friend_lists"))


def triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of friend triangles."""
    return triangles.triangle_count(_pairs(spark, folder))


def triangles_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles each member belongs to."""
    return triangles.triangles_per_member(_pairs(spark, folder)).select("user_id", "triangles")


def clustering_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Local clustering coefficient per member."""
    return triangles.clustering_coefficient(_pairs(spark, folder))


def global_clustering_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Transitivity of the friendship graph."""
    return triangles.global_clustering(_pairs(spark, folder))


def friend_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten non-friends per member sharing the most friends."""
    return triangles.recommendations(_pairs(spark, folder))


def friends_of_friends_count(spark: SparkSession, folder: str) -> DataFrame:
    """Members within one and two steps of each member."""
    return triangles.friends_of_friends(_pairs(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups labelled by their smallest member id."""
    return algorithms.connected_components(_pairs(spark, folder))


def hop_distance_from_user(spark: SparkSession, folder: str, source: int | None = None) -> DataFrame:
    """Fewest friendship steps from ``source`` (default: the best-connected member)."""
    if source is None:
        source = best_connected_member(spark, folder)
    return algorithms.hop_distances(_pairs(spark, folder), source)


def k_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Core number of every member with a friend."""
    return algorithms.core_numbers(_pairs(spark, folder))


def pagerank_scores(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank with damping 0.85."""
    return algorithms.pagerank(_pairs(spark, folder))


def community_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Friendship communities by label propagation."""
    return algorithms.label_propagation(_pairs(spark, folder))


def approx_friends_of_friends_count(spark: SparkSession, folder: str) -> DataFrame:
    """Two-step reach per member from HyperLogLog sketches."""
    return sketches.approx_reach(_pairs(spark, folder))


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and upper quantiles of the number of friends."""
    return sketches.degree_quantiles(friend_degrees(read_table(spark, folder, "friend_lists")))


def approx_triangle_count(spark: SparkSession, folder: str, sample_fraction: float = 1.0,
                          colours: int = 1) -> DataFrame:
    """Triangle estimate: colour sampling with ``colours`` > 1, edge sampling with
    ``sample_fraction`` < 1, and an exact count at the defaults."""
    if colours > 1:
        return sketches.colour_sampled_triangle_count(_pairs(spark, folder), colours)
    return sketches.approx_triangle_count(_pairs(spark, folder), sample_fraction)


def friendship_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Non-friend pairs two steps apart, scored by a model of later add events."""
    scored, _ = prediction.friendship_prediction(read_table(spark, folder, "friend_lists"), read_table(spark, folder, "friend_events"),
                        read_table(spark, folder, "user_profiles"), as_of=REPORT_AS_OF)
    return scored


def birth_year_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated birth years for members whose birth date cannot be read."""
    estimates, _ = prediction.birth_year_estimates(read_table(spark, folder, "friend_lists"), read_table(spark, folder, "user_profiles"))
    return estimates


def friend_chain_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    """For every logged pair request, a shortest chain of friends from one member to the other."""
    return chains.friend_chain_for_requests(read_table(spark, folder, "friend_lists"), read_table(spark, folder, "pair_requests"))


def k_truss_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How tightly knit each friendship is: the deepest k-truss it belongs to."""
    return algorithms.truss_numbers(friend_pairs(read_table(spark, folder, "friend_lists")))


def approx_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated closeness of each member to all others."""
    return sketches.approx_closeness(friend_pairs(read_table(spark, folder, "friend_lists")))


def listing_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of members who all reach each other by following who lists whom."""
    return circles.listing_circles(read_table(spark, folder, "friend_lists"))


def similar_friend_lists(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Pairs of members whose friend lists are nearly the same."""
    return similar_lists.similar_friend_lists(read_table(spark, folder, "friend_lists"), threshold)
