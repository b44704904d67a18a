"""Streaming jobs over ``friend_events``.

Each job appends the deliveries it receives to a ledger under its work folder and derives its
result from the earliest delivery of every event recorded so far. A batch therefore costs only
its own rows, late or redelivered events correct the result whichever delivery comes first, and
running a job again with the same work folder reads only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus.operators import events as ev
from amicus.operators.graph import both_directions, friend_pairs
from amicus.operators.shared_ids import shared_ids
from amicus.streaming.ledger import Ledger, Versions, run_stream


def _deliveries(spark: SparkSession, stream: DataFrame, work_dir: str) -> Ledger:
    return Ledger(spark, f"{work_dir}/deliveries", stream.select(*ev.EVENT_COLUMNS).schema)


def deduplicate_events(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """One row per event, its earliest delivery, over everything received up to now."""
    ledger = _deliveries(spark, stream, work_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger.write(ev.first_deliveries(batch.select(*ev.EVENT_COLUMNS)), batch_id)

    run_stream(stream, handle, f"{work_dir}/checkpoint")
    return ev.first_deliveries(ledger.read())


def _changes(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """The valid friendship changes received up to now, each once."""
    return ev.valid_changes(deduplicate_events(spark, stream, work_dir))


def hourly_changes(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Adds and removes per UTC hour; late events update their own hour."""
    return ev.hourly_counts(_changes(spark, stream, work_dir))


def daily_changes_per_member(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Adds and removes per member and UTC day."""
    return ev.daily_changes_per_member(_changes(spark, stream, work_dir))


def top_followed_daily(spark: SparkSession, stream: DataFrame, work_dir: str, k: int = 10) -> DataFrame:
    """For each day, the k members named most often as the new friend."""
    return ev.top_followed_daily(_changes(spark, stream, work_dir), k)


def daily_active_members(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Estimated distinct members taking part in changes, per day."""
    return ev.estimate_daily_members(ev.daily_member_sketches(_changes(spark, stream, work_dir)))


def current_friendships(spark: SparkSession, friend_lists: DataFrame, stream: DataFrame,
                        work_dir: str) -> DataFrame:
    """The friendship set after replaying the event stream onto the stored lists."""
    return ev.replay(friend_pairs(friend_lists), ev.pair_decisions(_changes(spark, stream, work_dir)))


def friendship_changes(spark: SparkSession, friend_lists: DataFrame, stream: DataFrame,
                       work_dir: str) -> DataFrame:
    """``(user_a, user_b, change)``: friendships ``added`` or ``removed`` since the last run.

    Every run keeps the friendship set it arrived at under ``work_dir``, and the next one reports
    the difference. The first run compares with the stored lists. A run that stops early reports
    nothing, so the next one includes its changes.
    """
    sets = Versions(spark, f"{work_dir}/friendships")
    if not sets.committed():
        sets.write(friend_pairs(friend_lists), 0)
    last = sets.committed()[-1]
    before = sets.read(last)
    decisions = ev.pair_decisions(_changes(spark, stream, work_dir))
    # Later runs start from the first set: an event that arrives late can undo an earlier decision.
    now = sets.write(ev.replay(sets.read(0), decisions), last + 1)
    compared = (before.withColumn("_was", F.lit(True))
                .join(now.withColumn("_is", F.lit(True)), ["user_a", "user_b"], "full_outer"))
    return (compared.where(F.col("_was").isNull() | F.col("_is").isNull())
            .select("user_a", "user_b",
                    F.when(F.col("_is").isNull(), "removed").otherwise("added").alias("change")))


def refresh_mutual_friends(previous_pairs: DataFrame, previous_mutual: DataFrame,
                           pairs_now: DataFrame) -> DataFrame:
    """Mutual friends for ``pairs_now``, recomputing only pairs that touch a changed member.

    A pair's common friends change only when one of its two members gains or loses a friend, so
    rows of untouched pairs are carried over from ``previous_mutual``.
    """
    keys = ["user_a", "user_b"]
    changed = (previous_pairs.withColumn("_was", F.lit(True))
               .join(pairs_now.withColumn("_is", F.lit(True)), keys, "full_outer")
               .where(F.col("_was").isNull() | F.col("_is").isNull()).select(*keys))
    affected = (changed.select(F.col("user_a").alias("m")).unionByName(changed.select(F.col("user_b").alias("m")))
                .distinct())
    by_a = affected.select(F.col("m").alias("user_a"))
    by_b = affected.select(F.col("m").alias("user_b"))
    kept = previous_mutual.join(by_a, "user_a", "left_anti").join(by_b, "user_b", "left_anti")
    touched = (pairs_now.join(by_a, "user_a", "left_semi")
               .unionByName(pairs_now.join(by_b, "user_b", "left_semi")).distinct())
    return kept.unionByName(shared_ids(both_directions(pairs_now), touched)).select("user_a", "user_b", "mutual")


def mutual_friends_after_events(spark: SparkSession, friend_lists: DataFrame, stream: DataFrame,
                                work_dir: str) -> DataFrame:
    """Keep the mutual-friends table of the replayed friendship set current, batch by batch.

    State lives under ``work_dir``: the deliveries received, and one version of the friendship
    set and mutual-friends table per batch. Each batch refreshes only the pairs touching members
    whose friendships changed.
    """
    deliveries = _deliveries(spark, stream, work_dir)
    pairs_v, mutual_v = Versions(spark, f"{work_dir}/pairs"), Versions(spark, f"{work_dir}/mutual")
    if -1 not in pairs_v.committed():
        pairs_v.write(friend_pairs(friend_lists), -1)
    base_pairs = pairs_v.read(-1)
    if not mutual_v.committed():
        mutual_v.write(ev.mutual_friends_in(base_pairs), -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        deliveries.write(ev.first_deliveries(batch.select(*ev.EVENT_COLUMNS)), batch_id)
        decisions = ev.pair_decisions(ev.kept_events(deliveries.read(before=batch_id + 1).drop("channel")))
        previous = mutual_v.latest_before(batch_id)
        now = pairs_v.write(ev.replay(base_pairs, decisions), batch_id)
        mutual_v.write(refresh_mutual_friends(pairs_v.read(previous), mutual_v.read(previous), now), batch_id)

    run_stream(stream, handle, f"{work_dir}/checkpoint")
    return mutual_v.read(mutual_v.committed()[-1]).select("user_a", "user_b", "mutual")
