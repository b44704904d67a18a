"""Connected components by alternating stars, with every round's edges written and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.session import new_work_dir


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as files, which also keeps size estimates from growing, and a digest of them."""
    path = new_work_dir(edges.sparkSession, "stars")
    edges.write.parquet(path)
    edges = edges.sparkSession.read.schema(edges.schema).parquet(path)
    digest = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").bitwiseAND(F.lit(0xFFFFFFFF)))).first()
    return edges, tuple(digest)


def _star(edges: DataFrame) -> DataFrame:
    """Join every edge's end ``a`` with the smallest end that it shares an edge with."""
    lowest = edges.groupBy(F.col("a").alias("center")).agg(F.min("b").alias("low"))
    return edges.join(lowest, F.col("a") == F.col("center"))


def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every end of an edge.

    ``edges`` has two columns of comparable ids, in either direction; self-loops and repeats do no
    harm. A large-star round hangs each node's larger neighbours under the smallest node near it, a
    small-star round does so for the smaller ones. The rounds needed grow with the logarithm of
    the number of nodes and not with the length of the longest chain; they end when nothing
    changes, and there is no limit on them.
    """
    a, b = edges.columns
    ends = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("a"), F.col(b).alias("b"))
    nodes = _written(ends)[0]
    # An edge is held once, as (larger, smaller).
    current, digest = _written(nodes.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while digest[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = F.least("low", "a")
        large = _written(_star(both).where("b > a").select(F.col("b").alias("a"), low.alias("b")).distinct())[0]
        starred = _star(large)
        small = starred.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .unionByName(starred.select("a", F.col("low").alias("b"))).distinct()
        current, new_digest = _written(small)
        if new_digest == digest:
            break
        digest = new_digest
    everyone = nodes.select(F.col("a").alias("node")).unionByName(nodes.select(F.col("b").alias("node"))).distinct()
    return everyone.join(current.withColumnRenamed("a", "node"), "node", "left") \
        .select("node", F.coalesce("b", "node").alias("component"))
