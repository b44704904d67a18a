"""Circles of listings: members who all reach each other by following who lists whom.

Members who list each other are in one circle, which joins most of them at the cost of undirected groups. What
is left are one-way listings between these groups. Their circles are found by passing the smallest id along the
listings: an id that gets its own back is the smallest of its circle, and all that lead to it from among
those it reached first belong to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.operators.components import component_labels
from amicus.operators.graph import friend_edges, friendships
from amicus.session import written


def _could_return(listings: DataFrame) -> DataFrame:
    """Drop listings that no circle can hold: from where nothing leads to, or to where nothing leads on."""
    left = listings.count()
    while True:
        listings = written(listings
                               .join(listings.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                               .join(listings.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
                               .select("src", "dst"))
        before, left = left, listings.count()
        if left == before:
            return listings


def _first_reached_by(listings: DataFrame) -> DataFrame:
    """``(node, lowest)``: the smallest id from which a chain of listings leads to each node, itself included."""
    nodes = listings.select(F.col("src").alias("node")).unionByName(listings.select(F.col("dst").alias("node"))).distinct()
    lowest = written(nodes.select("node", F.col("node").alias("lowest"), F.lit(True).alias("fell")))
    while not lowest.where("fell").isEmpty():
        told = (lowest.where("fell").join(listings, F.col("node") == F.col("src"))
                .groupBy(F.col("dst").alias("node")).agg(F.min("lowest").alias("told")))
        lower = F.least("lowest", "told")
        lowest = written(lowest.join(told, "node", "left")
                             .select("node", lower.alias("new"), (lower < F.col("lowest")).alias("fell"))
                             .withColumnRenamed("new", "lowest"))
    return lowest.select("node", "lowest")


def circles(listings: DataFrame) -> DataFrame:
    """``(node, circle)`` for the nodes of ``(src, dst)`` that share a circle with another node.

    ``circle`` is the smallest node in it.
    """
    found = None
    listings = _could_return(written(listings.where("src <> dst").distinct()))
    while not listings.isEmpty():
        lowest = _first_reached_by(listings)
        of_src, of_dst = (lowest.select(F.col("node").alias(x), F.col("lowest").alias(f"_{x}")) for x in ("src", "dst"))
        # A circle's nodes were all reached by the same smallest id, so other listings are not needed.
        within = written(listings.join(of_src, "src").join(of_dst, "dst").where("_src = _dst")
                             .select("src", "dst", F.col("_src").alias("circle")))
        members = newest = written(within.select(F.col("circle").alias("node"), "circle").distinct())
        while not newest.isEmpty():
            newest = written(within.join(newest.select(F.col("node").alias("dst")), "dst", "left_semi")
                                 .select(F.col("src").alias("node"), "circle").distinct()
                                 .join(members, "node", "left_anti"))
            members = written(members.unionByName(newest))
        found = members if found is None else found.unionByName(members)
        rest = within.select("src", "dst")
        for end in ("src", "dst"):
            rest = rest.join(members.select(F.col("node").alias(end)), end, "left_anti")
        listings = _could_return(written(rest.select("src", "dst")))
    return found if found is not None else listings.toDF("node", "circle")


def listing_circles(friend_lists: DataFrame) -> DataFrame:
    """``(user_id, circle_id)`` for everyone who lists or is listed; ``circle_id`` is the smallest id in the circle."""
    edges = written(friend_edges(friend_lists).where("user_id <> friend_id"))
    groups = written(component_labels(friendships(edges)))
    of_src, of_dst = (groups.select(F.col("node").alias(x), F.col("component").alias(f"_{x}")) for x in ("user_id", "friend_id"))
    between = (edges.join(of_src, "user_id", "left").join(of_dst, "friend_id", "left")
               .select(F.coalesce("_user_id", "user_id").alias("src"), F.coalesce("_friend_id", "friend_id").alias("dst")))
    joined = circles(between).withColumnRenamed("node", "component")
    everyone = edges.select("user_id").unionByName(edges.select(F.col("friend_id").alias("user_id"))).distinct()
    return (everyone.join(groups.withColumnRenamed("node", "user_id"), "user_id", "left")
            .withColumn("component", F.coalesce("component", "user_id")).join(joined, "component", "left")
            .select("user_id", F.coalesce("circle", "component").alias("circle_id")))
