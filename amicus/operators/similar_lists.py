"""Members with nearly the same friend list, without comparing all members.

Two lists that share enough must share one of their rarest ids, so members only meet at those. Of a short list
and a longer one, the short one's rarest ids can be fewer still, which keeps members apart who have nothing but a
popular friend in common (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Pairs that meet are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.operators.graph import friend_edges, list_sizes
from amicus.operators.ranking import number_in_group
from amicus.operators.shared_ids import shared_ids
from amicus.session import materialize

# Keeps a threshold such as 0.6 from asking for one id too many because of its last binary digit.
_SLACK = 1e-9


def similar_friend_lists(friend_lists: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(user_a, user_b, shared, similarity)`` for members whose lists are at least ``threshold`` alike.

    Similarity is the number of ids on both lists over the number on either; ``threshold`` lies above 0.
    A list is the set of a member's ids, their own among them if it is listed. Members without ids give no row.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    edges = materialize(friend_edges(friend_lists))
    sizes = materialize(list_sizes(edges))
    listed_by = edges.groupBy("friend_id").agg(F.count(F.lit(1)).alias("fans"))
    ordered = number_in_group(edges.join(listed_by, "friend_id"), "user_id", ["fans", "friend_id"], "place").join(sizes, "user_id")

    def rarest(least_shared: float) -> DataFrame:
        """The ids of each list of which a list sharing that part of it must hold one."""
        needed = F.ceil(F.col("listed") * F.lit(least_shared) - F.lit(_SLACK))
        return ordered.where(F.col("place") <= F.col("listed") - needed + 1).select("friend_id", "user_id", "listed")

    ordered = materialize(ordered)
    short = rarest(2 * threshold / (1 + threshold)).toDF("friend_id", "short", "_short")
    long = rarest(threshold).toDF("friend_id", "long", "_long")
    in_order = (F.col("_short") < F.col("_long")) | ((F.col("_short") == F.col("_long")) & (F.col("short") < F.col("long")))
    met = (short.join(long, "friend_id").where(in_order & (F.col("_short") >= F.col("_long") * F.lit(threshold) - F.lit(_SLACK)))
           .select(F.least("short", "long").alias("user_a"), F.greatest("short", "long").alias("user_b")).distinct())
    shared = shared_ids(edges, met, counted=True)
    of_a, of_b = (sizes.select(F.col("user_id").alias(x), F.col("listed").alias(f"_{x}")) for x in ("user_a", "user_b"))
    alike = F.col("shared") / (F.col("_user_a") + F.col("_user_b") - F.col("shared"))
    return (shared.join(of_a, "user_a").join(of_b, "user_b").withColumn("similarity", alike)
            .where(F.col("similarity") >= F.lit(threshold)).select("user_a", "user_b", "shared", "similarity"))
