"""The friendship graph derived from landed friend lists.

A member's *list* is the set of non-null ids over all their ``friend_lists`` rows. Two members
are *friends* when they differ and each lists the other. Lists are kept as narrow directed
edge rows rather than arrays, so no operator has to hold a popular member's whole list in one
row; every shuffle is keyed by a pair or partially aggregated before it leaves the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.operators.ranking import rank_top


def listed_ids(friend_lists: DataFrame) -> DataFrame:
    """All list entries ``(user_id, friend_id)`` as landed: repeats kept, nulls removed."""
    return (friend_lists
            .select("user_id", F.explode("friends").alias("friend_id"))
            .where(F.col("friend_id").isNotNull()))


def friend_edges(friend_lists: DataFrame) -> DataFrame:
    """Distinct directed listings: one row per member and each id on their list.

    The de-duplication shuffles on the whole pair, so a member with a huge list is spread over
    many tasks, and repeated rows are already merged by the map-side partial aggregate.
    """
    return listed_ids(friend_lists).distinct()


def list_sizes(edges: DataFrame) -> DataFrame:
    """``(user_id, listed)``: the number of distinct ids on each member's list."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("listed"))


def list_owners(friend_lists: DataFrame) -> DataFrame:
    """Members who own at least one ``friend_lists`` row, even a null or empty one."""
    return friend_lists.select("user_id").distinct()


def friendships(entries: DataFrame) -> DataFrame:
    """Unordered friend pairs ``(user_a < user_b)`` from directed list entries.

    Both directions of a pair meet under one key, so one aggregation decides reciprocity; the
    input may hold repeats, which the map-side partial aggregate collapses. Self-listings never
    form a pair.
    """
    a = F.least("user_id", "friend_id")
    b = F.greatest("user_id", "friend_id")
    return (entries.where(F.col("user_id") != F.col("friend_id"))
            .groupBy(a.alias("user_a"), b.alias("user_b"))
            .agg(F.bool_or(F.col("user_id") == a).alias("_fwd"),
                 F.bool_or(F.col("user_id") == b).alias("_back"))
            .where(F.col("_fwd") & F.col("_back"))
            .select("user_a", "user_b"))


def friend_pairs(friend_lists: DataFrame) -> DataFrame:
    """Friendships straight from ``friend_lists``."""
    return friendships(listed_ids(friend_lists))


def both_directions(pairs: DataFrame) -> DataFrame:
    """Friendships as directed rows ``(user_id, friend_id)``, two per pair."""
    return (pairs.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id"))
            .unionByName(pairs.select(F.col("user_b").alias("user_id"), F.col("user_a").alias("friend_id"))))


def degrees(pairs: DataFrame) -> DataFrame:
    """``(user_id, friends)`` for every member with at least one friend."""
    return both_directions(pairs).groupBy("user_id").agg(F.count(F.lit(1)).alias("friends"))


def one_sided(friend_lists: DataFrame) -> DataFrame:
    """Listings that are not returned, with whether the listed member owns a list at all."""
    entries = listed_ids(friend_lists).where(F.col("user_id") != F.col("friend_id"))
    a = F.least("user_id", "friend_id")
    b = F.greatest("user_id", "friend_id")
    one_way = (entries.groupBy(a.alias("user_a"), b.alias("user_b"))
               .agg(F.bool_or(F.col("user_id") == a).alias("a_lists_b"),
                    F.bool_or(F.col("user_id") == b).alias("b_lists_a"))
               .where(F.col("a_lists_b") != F.col("b_lists_a"))
               .select(F.when(F.col("a_lists_b"), F.col("user_a")).otherwise(F.col("user_b")).alias("user_id"),
                       F.when(F.col("a_lists_b"), F.col("user_b")).otherwise(F.col("user_a")).alias("friend_id")))
    owners = list_owners(friend_lists).select(F.col("user_id").alias("friend_id"), F.lit(True).alias("_owns"))
    return (one_way.join(owners, "friend_id", "left")
            .select("user_id", "friend_id", F.coalesce("_owns", F.lit(False)).alias("friend_has_list")))


def dangling_references(friend_lists: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct listings whose id names nobody: no friend-list row and no profile."""
    known = (friend_lists.select("user_id").unionByName(profiles.select("user_id"))
             .distinct().withColumnRenamed("user_id", "friend_id"))
    return friend_edges(friend_lists).join(known, "friend_id", "left_anti").select("user_id", "friend_id")


def friend_degrees(friend_lists: DataFrame) -> DataFrame:
    """Per list owner: reciprocal friends and the size of their own de-duplicated list."""
    edges = friend_edges(friend_lists)
    owners = list_owners(friend_lists)
    sizes = list_sizes(edges)
    deg = degrees(friendships(edges))
    return (owners.join(sizes, "user_id", "left").join(deg, "user_id", "left")
            .select("user_id", F.coalesce("friends", F.lit(0)).cast("bigint").alias("friends"),
                    F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed")))


def degree_distribution(friend_lists: DataFrame) -> DataFrame:
    """How many list owners have each number of friends (0 included)."""
    return (friend_degrees(friend_lists).groupBy(F.col("friends").alias("degree"))
            .agg(F.count(F.lit(1)).alias("members")))


def users_without_friends(friend_lists: DataFrame, profiles: DataFrame) -> DataFrame:
    """Members with a profile and no reciprocal friendship, with their list status."""
    edges = friend_edges(friend_lists)
    deg = degrees(friendships(edges))
    owners = list_owners(friend_lists).withColumn("has_list", F.lit(True))
    sizes = list_sizes(edges)
    return (profiles.select("user_id").distinct()
            .join(deg, "user_id", "left_anti")
            .join(owners, "user_id", "left")
            .join(sizes, "user_id", "left")
            .select("user_id", F.coalesce("has_list", F.lit(False)).alias("has_list"),
                    F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed")))


def top_by_degree(friend_lists: DataFrame, k: int = 20) -> DataFrame:
    """The k members with the most friends; ties by smaller id."""
    return rank_top(degrees(friend_pairs(friend_lists)), [F.desc("friends"), F.asc("user_id")], k) \
        .select("rank", "user_id", "friends")
