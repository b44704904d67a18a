"""The friendship event feed: redelivery removal, replay onto the stored graph, and counts.

Deliveries of one event share every column except ``received_at``. The kept delivery is the
earliest one. Replay is decided per unordered pair by the latest event (``event_time``, then
``event_id``), so late arrivals land where they belong and the result never depends on
arrival order. Popular members appear in a large share of events; every aggregation here is
keyed by event, pair or (member, day) and partially aggregated map-side, so the hot member's
rows are reduced before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.functions.columns import event_kind, utc_day, utc_hour_start
from amicus.operators.graph import both_directions, friend_edges, friendships
from amicus.operators.ranking import rank_top, rank_within
from amicus.operators.shared_ids import shared_ids
from amicus.session import materialize

ADD, REMOVE = "add", "remove"
EVENT_COLUMNS = ["event_id", "user_id", "friend_id", "event_type", "channel", "event_time", "received_at"]


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the delivery with the earliest ``received_at``."""
    rest = [c for c in events.columns if c != "event_id"]
    first = events.groupBy("event_id").agg(F.min_by(F.struct(*rest), F.col("received_at")).alias("d"))
    return first.select("event_id", *[F.col(f"d.{c}").alias(c) for c in rest])


def valid_changes(events: DataFrame) -> DataFrame:
    """Events naming two different members with a recognised type; adds ``kind``."""
    return (events.withColumn("kind", event_kind("event_type"))
            .where(F.col("friend_id").isNotNull() & (F.col("user_id") != F.col("friend_id"))
                   & F.col("kind").isin(ADD, REMOVE)))


def kept_events(events: DataFrame) -> DataFrame:
    """One row per event (its earliest delivery), kept when that delivery is a valid change.

    The earliest delivery decides even when a redelivery carries different values, so the
    de-duplication runs before the validity filter.
    """
    return valid_changes(first_deliveries(events))


def pair_decisions(kept: DataFrame) -> DataFrame:
    """Per unordered pair with events: whether the latest event makes them friends."""
    return (kept.groupBy(F.least("user_id", "friend_id").alias("user_a"),
                         F.greatest("user_id", "friend_id").alias("user_b"))
            .agg(F.max_by(F.col("kind") == ADD, F.struct("event_time", "event_id")).alias("is_friend"),
                 F.max(F.struct("event_time", "event_id")).alias("decided_by")))


def replay(base_pairs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Friendships after the events: decided pairs follow their last event, others keep the base."""
    base = base_pairs.select("user_a", "user_b", F.lit(True).alias("_base"))
    merged = base.join(decisions.select("user_a", "user_b", "is_friend"), ["user_a", "user_b"], "full_outer")
    return (merged.where(F.coalesce(F.col("is_friend"), F.col("_base")))
            .select("user_a", "user_b"))


def current_friendships(friend_lists: DataFrame, events: DataFrame) -> DataFrame:
    """The friendship set after replaying the event feed onto the stored lists."""
    return replay(friendships(friend_edges(friend_lists)), pair_decisions(kept_events(events)))


def mutual_friends_in(pairs: DataFrame) -> DataFrame:
    """Common friends of every friend pair of a symmetric friendship set."""
    pairs = materialize(pairs)
    return shared_ids(both_directions(pairs), pairs)


def hourly_counts(kept: DataFrame) -> DataFrame:
    """Adds and removes per UTC hour of ``event_time``."""
    return (kept.groupBy(utc_hour_start("event_time").alias("window_start"))
            .agg(F.count_if(F.col("kind") == ADD).alias("adds"),
                 F.count_if(F.col("kind") == REMOVE).alias("removes")))


def daily_changes_per_member(kept: DataFrame) -> DataFrame:
    """Adds and removes each member took part in, per UTC day; each event counts for both members."""
    involved = kept.select(F.explode(F.array("user_id", "friend_id")).alias("user_id"),
                           utc_day("event_time").alias("day"), "kind")
    return (involved.groupBy("user_id", "day")
            .agg(F.count_if(F.col("kind") == ADD).alias("adds"),
                 F.count_if(F.col("kind") == REMOVE).alias("removes")))


def daily_add_counts(kept: DataFrame) -> DataFrame:
    """``(day, friend_id, adds)``: add events naming each member as the new friend, per day."""
    return (kept.where(F.col("kind") == ADD)
            .groupBy(utc_day("event_time").alias("day"), "friend_id")
            .agg(F.count(F.lit(1)).alias("adds")))


def top_followed_daily(kept: DataFrame, k: int = 10) -> DataFrame:
    """For each day, the k members named most often as the new friend."""
    ranked = rank_within(daily_add_counts(kept), ["day"], [F.desc("adds"), F.asc("friend_id")], k)
    return ranked.select("day", "rank", "friend_id", "adds")


def top_followed(kept: DataFrame, k: int = 100) -> DataFrame:
    """Heavy hitters among new friends: the k members with the most add events and their counts.

    Counting is a partially aggregated group-by, so memory per task is bounded by the distinct
    members it sees, and the counts are exact (any id above 1/k of all adds is among the k).
    """
    counts = (kept.where(F.col("kind") == ADD).groupBy("friend_id")
              .agg(F.count(F.lit(1)).alias("adds_estimate")))
    return rank_top(counts, [F.desc("adds_estimate"), F.asc("friend_id")], k).select("friend_id", "adds_estimate")


def late_events(events: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Events whose first delivery came more than ``max_delay_seconds`` after they happened."""
    first = events.groupBy("event_id").agg(F.min_by("event_time", "received_at").alias("event_time"),
                                           F.min("received_at").alias("received_at"))
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (first.withColumn("delay_seconds", delay.cast("double"))
            .where(F.col("delay_seconds") > F.lit(float(max_delay_seconds))))


# Relative error about 0.4% with 64 KB a day.
DAILY_SKETCH_LG_K = 16


def daily_member_sketches(kept: DataFrame, lg_k: int = DAILY_SKETCH_LG_K) -> DataFrame:
    """``(day, sketch)``: a mergeable HyperLogLog sketch of the members active each day."""
    involved = kept.select(utc_day("event_time").alias("day"),
                           F.explode(F.array("user_id", "friend_id")).alias("member"))
    return involved.groupBy("day").agg(F.hll_sketch_agg("member", lg_k).alias("sketch"))


def estimate_daily_members(sketches: DataFrame) -> DataFrame:
    """Merge sketches per day (from any number of batches) and estimate distinct members."""
    return (sketches.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("day", F.hll_sketch_estimate("sketch").cast("double").alias("members_estimate")))
