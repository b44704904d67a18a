"""Ranking helpers, including the skew-safe next-row-in-group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from amicus.operators.ranking import next_in_group
from tests.helpers import rows


def test_next_in_group_equals_lead_with_a_hot_key(spark):
    rnd = random.Random(4)
    # Key 1 holds most rows, so range partitioning splits it over several pieces.
    data = [(1, i, rnd.randint(0, 10_000)) for i in range(3000)]
    data += [(k, i, rnd.randint(0, 10_000)) for k in range(2, 60) for i in range(rnd.randint(1, 20))]
    df = spark.createDataFrame(data, "k BIGINT, seq BIGINT, v BIGINT")
    got = next_in_group(df, "k", ["seq"], "v", "next_v")
    want = df.withColumn("next_v", F.lead("v").over(Window.partitionBy("k").orderBy("seq")))
    assert rows(got.select("k", "seq", "v", "next_v")) == rows(want)
    pieces = df.repartitionByRange(4, "k", "seq").where(F.col("k") == 1) \
        .select(F.spark_partition_id().alias("p")).distinct().count()
    assert pieces > 1
