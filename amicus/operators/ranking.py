"""Ranking helpers: global top-k and top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps only its own k
    best rows, so at most k rows per task reach the final merge. The rank is then numbered
    over those k rows alone.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def rank_within(df: DataFrame, partition: list[str], order: list[Column], k: int) -> DataFrame:
    """The first k rows of each group with ``rank`` 1..k.

    A ``row_number() <= k`` filter lets Spark insert a group limit before the shuffle, so even a
    group holding a third of the rows sends only k rows per task to the window.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= k))


def next_in_group(df: DataFrame, key: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the next row of the same ``key`` in ``order`` (null at the end).

    A plain ``lead`` over ``partitionBy(key)`` sorts each key in one task, so a key holding a
    third of the rows would hold a third of the work. Here rows are range-partitioned by
    ``(key, *order)``, which splits a hot key over many partitions; ``lead`` runs within each
    (partition, key) piece, and the last row of a piece takes the first value of the key's
    next piece. The piece table has at most one row per key plus one per partition boundary.
    """
    from amicus.session import materialize
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = materialize(df.repartitionByRange(parts, key, *order)
                         .withColumn("_piece", F.spark_partition_id()))
    within = Window.partitionBy("_piece", key).orderBy(*order)
    local = pieces.withColumn(out, F.lead(value).over(within))
    firsts = (pieces.groupBy(key, "_piece")
              .agg(F.min_by(F.col(value), F.struct(*order)).alias("_first")))
    following = firsts.withColumn("_next_first", F.lead("_first").over(Window.partitionBy(key).orderBy("_piece")))
    patched = local.join(following.select(key, "_piece", "_next_first"), [key, "_piece"], "left")
    return patched.withColumn(out, F.coalesce(F.col(out), F.col("_next_first"))).drop("_piece", "_next_first")


def number_in_group(df: DataFrame, key: str, order: list[str], out: str) -> DataFrame:
    """Add ``out``: 1, 2, ... over the rows of each ``key`` in ``order``.

    Like ``next_in_group`` it splits a hot key over many range partitions. Rows are numbered within
    their piece, and the rows in the key's earlier pieces are added.
    """
    from amicus.session import materialize
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = materialize(df.repartitionByRange(parts, key, *order).withColumn("_piece", F.spark_partition_id()))
    earlier = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = (pieces.groupBy(key, "_piece").agg(F.count(F.lit(1)).alias("_n"))
              .select(key, "_piece", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy("_piece", key).orderBy(*order))
    return (pieces.withColumn(out, within).join(before, [key, "_piece"])
            .withColumn(out, F.col(out) + F.col("_before")).drop("_piece", "_before"))
