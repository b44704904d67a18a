"""Shortest chains of friends between many pairs of members at once.

Every asked member starts a search, shared by all pairs that name them. In each round a pair's cheaper
side takes one more friendship step, and the pair is answered as soon as its two searches meet,
so two searches of half the length replace one that would reach most of the graph. Every reached
member remembers who led there, from which the chains are rebuilt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.operators.graph import both_directions, friend_pairs
from amicus.operators.mutual import requested_pairs
from amicus.session import written

PAIR = ["user_a", "user_b"]


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _search(pairs: DataFrame, asked: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Where the searches of each pair met, and ``(source, node, step, via)`` for all they reached.

    A search that reaches nobody new has seen its whole connected group, which ends its pairs.
    Members next to a search's outermost ones are one step nearer, as far, or new. So only the last two steps
    of searches that still have a pair to answer are kept at hand; everything else is read once, for the chains.
    """
    edges = written(both_directions(pairs))
    degree = written(edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("friends")))
    links = written(edges.join(degree.withColumnRenamed("user_id", "friend_id"), "friend_id")
                    .select(F.col("user_id").alias("node"), "friend_id", "friends"))
    sources = asked.select(F.explode(F.array(*PAIR)).alias("source")).distinct()
    last = written(sources.join(degree.withColumnRenamed("user_id", "source"), "source").select(
        "source", F.col("source").alias("node"), F.lit(0).cast("long").alias("step"), "friends", F.lit(True).alias("outer")))
    reached, met = [last.select("source", "node", "step", F.lit(None).cast("long").alias("via"))], []
    while True:
        cost = last.where("outer").groupBy("source").agg(F.sum("friends").alias("cost"))
        of_a, of_b = (cost.select(F.col("source").alias(x), F.col("cost").alias(f"_{x}")) for x in PAIR)
        a_grows = F.col("_user_a") <= F.col("_user_b")
        asked = written(asked.join(of_a, "user_a").join(of_b, "user_b").select(
            *PAIR, F.when(a_grows, F.col("user_a")).otherwise(F.col("user_b")).alias("source"),
            F.when(a_grows, F.col("user_b")).otherwise(F.col("user_a")).alias("other")))
        if asked.isEmpty():
            return (_union(met) if met else None), _union(reached)
        growing = asked.select("source").distinct()
        inner = last.join(growing, "source", "left_semi")
        steps = inner.where("outer").join(links, "node").select(
            "source", F.col("friend_id").alias("node"), (F.col("step") + 1).alias("step"), F.col("node").alias("via"),
            links["friends"], F.lit(True).alias("new"))
        known = inner.select("source", "node", "step", F.lit(None).cast("long").alias("via"), "friends", F.lit(False).alias("new"))
        grown = written(steps.unionByName(known).groupBy("source", "node")
                        .agg(F.max("step").alias("step"), F.min("via").alias("via"), F.max("friends").alias("friends"), F.min("new").alias("new"))
                        .where("new").drop("new"))
        reached.append(grown.select("source", "node", "step", "via"))
        # The searches had nobody in common before, so they meet between those just reached and the other's outermost.
        outer = grown.select("source", "node", "step", "friends", F.lit(True).alias("outer"))
        opposite = last.where("outer").unionByName(outer).select(F.col("source").alias("other"), "node", F.col("step").alias("rest"))
        meetings = written(asked.join(opposite, "other").join(grown.select("source", "node", "step"), ["source", "node"])
                           .groupBy(*PAIR, "source").agg(F.min(F.struct((F.col("step") + F.col("rest")).alias("hops"), "node", "step")).alias("m"))
                           .select(*PAIR, "source", "m.*"))
        met.append(meetings)
        asked = written(asked.select(*PAIR).join(meetings, PAIR, "left_anti"))
        still = asked.select(F.explode(F.array(*PAIR)).alias("source")).distinct()
        last = written(last.join(growing, "source", "left_anti")
                       .unionByName(inner.where("outer").withColumn("outer", F.lit(False))).unionByName(outer)
                       .join(still, "source", "left_semi"))


def _walk_back(met: DataFrame, reached: DataFrame) -> DataFrame:
    """``chain`` from each source to the meeting point, as ``(user_a, user_b, source, chain)``.

    All walks go back from the same step at once, so each step's members are read once.
    """
    steps = F.when(F.col("end") == F.col("source"), F.col("step")).otherwise(F.col("hops") - F.col("step"))
    walks = written(met.select("*", F.explode(F.array(*PAIR)).alias("end")).select(
        *PAIR, F.col("end").alias("source"), steps.alias("step"), "node", F.array("node").alias("chain")))
    for step in range(walks.agg(F.max("step")).first()[0] or 0, 1, -1):
        led = reached.where(F.col("step") == step).select("source", "node", "via")
        walks = written(walks.where(F.col("step") < step).unionByName(
            walks.where(F.col("step") == step).join(led, ["source", "node"]).select(
                *PAIR, "source", (F.col("step") - 1).alias("step"), F.col("via").alias("node"), F.concat(F.array("via"), "chain").alias("chain"))))
    # Whoever is one step away was reached from the source itself.
    return walks.select(*PAIR, "source", F.when(F.col("step") == 1, F.concat(F.array("source"), "chain")).otherwise(F.col("chain")).alias("chain"))


def shortest_chains(pairs: DataFrame, asked: DataFrame) -> DataFrame:
    """``(user_a, user_b, hops, chain)`` for each different pair of ``asked`` that friendships connect.

    ``pairs`` holds friendships and ``asked`` pairs of different members, both as ``user_a < user_b``.
    ``chain`` leads from ``user_a`` to ``user_b`` in ``hops`` steps, the fewest possible.
    """
    met, reached = _search(pairs, asked.select(*PAIR).distinct())
    if met is None:
        return asked.select(*PAIR, F.lit(0).cast("long").alias("hops"), F.array("user_a").alias("chain")).limit(0)
    halves = _walk_back(met, reached)
    from_a = halves.where("source = user_a").select(*PAIR, F.col("chain").alias("_a"))
    from_b = halves.where("source = user_b").select(*PAIR, F.col("chain").alias("_b"))
    # Both halves end at the member where they met.
    rest = F.reverse(F.slice("_b", F.lit(1), F.size("_b") - 1))
    return met.join(from_a, PAIR).join(from_b, PAIR).select(*PAIR, "hops", F.concat("_a", rest).alias("chain"))


def friend_chain_for_requests(friend_lists: DataFrame, requests: DataFrame) -> DataFrame:
    """A shortest chain of friends for every logged pair request; null where none joins the two."""
    requested = requested_pairs(requests)
    chains = shortest_chains(friend_pairs(friend_lists), requested)
    return requested.join(chains, PAIR, "left").select("request_id", *PAIR, "hops", "chain")
