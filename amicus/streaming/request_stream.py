"""Answering pair requests as they arrive.

The friend lists are static for the life of the stream, so their de-duplicated listings are
staged once as a table; each micro-batch of requests is then answered with joins against it,
and the answers are written to a ledger so every request is answered once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from amicus.operators.graph import friend_edges, list_sizes
from amicus.operators.mutual import common_ids
from amicus.streaming.ledger import Ledger, Versions, run_stream

ANSWER_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("user_a", LongType()), StructField("user_b", LongType()),
    StructField("are_friends", BooleanType()), StructField("mutual_count", LongType())])


def answer_requests(requests: DataFrame, edges: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(request_id, user_a, user_b, are_friends, mutual_count)`` for requests with two ids."""
    asked = (requests.where(F.col("user_b").isNotNull())
             .select("request_id", F.least("user_a", "user_b").alias("user_a"),
                     F.greatest("user_a", "user_b").alias("user_b")))
    pairs = asked.where(F.col("user_a") != F.col("user_b")).select("user_a", "user_b").distinct()
    forward = edges.select(F.col("user_id").alias("user_a"), F.col("friend_id").alias("user_b"), F.lit(True).alias("_f"))
    backward = edges.select(F.col("friend_id").alias("user_a"), F.col("user_id").alias("user_b"), F.lit(True).alias("_r"))
    counts = common_ids(edges, pairs, sizes).groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("_n"))
    facts = (pairs.join(forward, ["user_a", "user_b"], "left").join(backward, ["user_a", "user_b"], "left")
             .join(counts, ["user_a", "user_b"], "left")
             .select("user_a", "user_b",
                     (F.coalesce("_f", F.lit(False)) & F.coalesce("_r", F.lit(False))).alias("are_friends"),
                     F.coalesce("_n", F.lit(0)).cast("bigint").alias("mutual_count")))
    return (asked.join(facts, ["user_a", "user_b"], "left")
            .select("request_id", "user_a", "user_b",
                    F.coalesce("are_friends", F.lit(False)).alias("are_friends"),
                    F.coalesce("mutual_count", F.lit(0)).cast("bigint").alias("mutual_count")))


def answer_request_stream(spark: SparkSession, friend_lists: DataFrame, requests_stream: DataFrame,
                          work_dir: str) -> DataFrame:
    """Answer every request of the stream once; returns all answers recorded so far."""
    staged_edges, staged_sizes = Versions(spark, f"{work_dir}/edges"), Versions(spark, f"{work_dir}/sizes")
    if not staged_edges.committed():
        staged_edges.write(friend_edges(friend_lists), 0)
    edges = staged_edges.read(0)
    if not staged_sizes.committed():
        staged_sizes.write(list_sizes(edges), 0)
    sizes = staged_sizes.read(0)
    answers = Ledger(spark, f"{work_dir}/answers", ANSWER_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        answers.write(answer_requests(batch, edges, sizes), batch_id)

    run_stream(requests_stream, handle, f"{work_dir}/checkpoint")
    return answers.read()
