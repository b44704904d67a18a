"""Streaming jobs: results equal the batch plans whatever the batch boundaries, and a restart
with new files neither loses nor double-counts anything."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from amicus.operators import events as ev
from amicus.operators import profiles as prof
from amicus.plans import event_queries
from amicus.sources.tables import read_table, read_table_stream
from amicus.streaming import event_streams, profile_stream
from tests.helpers import rows


def _land_in_parts(spark, df, folder, name, order_col, parts):
    """Write ``df`` as ``parts`` files in arrival order, returning the file paths."""
    ordered = df.withColumn("_pos", F.row_number().over(Window.orderBy(order_col, df.columns[0])))
    total = ordered.count()
    paths = []
    for i in range(parts):
        lo, hi = i * total // parts, (i + 1) * total // parts
        path = os.path.join(folder, f"staging-{name}-{i}")
        ordered.where((F.col("_pos") > lo) & (F.col("_pos") <= hi)).drop("_pos").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(path, folder, name, i):
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    part = [p for p in os.listdir(path) if p.endswith(".parquet")][0]
    os.link(os.path.join(path, part), os.path.join(target, f"part-{i:03d}.parquet"))


def test_event_streams_survive_restart_and_match_batch(spark, data_dir, scratch):
    events = read_table(spark, f"{data_dir}/odd", "friend_events")
    staged = _land_in_parts(spark, events, scratch, "friend_events", "received_at", 3)
    land = os.path.join(scratch, "landing")
    dedup_dir, hourly_dir = os.path.join(scratch, "dedup"), os.path.join(scratch, "hourly")
    for i in range(2):
        _publish(staged[i], land, "friend_events", i)
    stream = read_table_stream(spark, land, "friend_events", max_files_per_trigger=1)
    event_streams.deduplicate_events(spark, stream, dedup_dir)
    event_streams.hourly_changes(spark, read_table_stream(spark, land, "friend_events", 1), hourly_dir)
    # A third file lands; the restarted jobs only process it.
    _publish(staged[2], land, "friend_events", 2)
    deduped = event_streams.deduplicate_events(spark, read_table_stream(spark, land, "friend_events", 1), dedup_dir)
    hourly = event_streams.hourly_changes(spark, read_table_stream(spark, land, "friend_events", 1), hourly_dir)
    assert deduped.groupBy("event_id").count().where("count > 1").count() == 0
    assert rows(deduped) == rows(ev.first_deliveries(events).select(*ev.EVENT_COLUMNS))
    assert rows(hourly) == rows(ev.hourly_counts(ev.kept_events(events)))


def test_profile_stream_equals_batch_upsert(spark, data_dir, scratch):
    base = read_table(spark, f"{data_dir}/odd", "user_profiles")
    updates = read_table(spark, f"{data_dir}/odd", "profile_updates")
    staged = _land_in_parts(spark, updates, scratch, "profile_updates", "received_at", 2)
    land = os.path.join(scratch, "landing")
    for i, path in enumerate(staged):
        _publish(path, land, "profile_updates", i)
    result = profile_stream.upsert_profile_stream(
        spark, base, read_table_stream(spark, land, "profile_updates", 1), os.path.join(scratch, "upsert"))
    assert rows(result) == rows(prof.apply_profile_updates(base, updates))


def test_incremental_mutual_friends_match_full_recompute(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    lists = read_table(spark, folder, "friend_lists")
    events = read_table(spark, folder, "friend_events")
    staged = _land_in_parts(spark, events, scratch, "friend_events", "received_at", 3)
    land = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "mutual")
    for i in range(2):
        _publish(staged[i], land, "friend_events", i)
    event_streams.mutual_friends_after_events(spark, lists, read_table_stream(spark, land, "friend_events", 1), work)
    _publish(staged[2], land, "friend_events", 2)
    result = event_streams.mutual_friends_after_events(
        spark, lists, read_table_stream(spark, land, "friend_events", 1), work)
    assert rows(result) == rows(ev.mutual_friends_in(ev.current_friendships(lists, events)))


def test_profile_history_stream_equals_batch_history(spark, data_dir, scratch):
    updates = read_table(spark, f"{data_dir}/odd", "profile_updates")
    staged = _land_in_parts(spark, updates, scratch, "profile_updates", "received_at", 3)
    land = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "history")
    for i in range(2):
        _publish(staged[i], land, "profile_updates", i)
    profile_stream.profile_history_stream(spark, read_table_stream(spark, land, "profile_updates", 1), work)
    _publish(staged[2], land, "profile_updates", 2)
    result = profile_stream.profile_history_stream(spark, read_table_stream(spark, land, "profile_updates", 1), work)
    assert rows(result) == rows(prof.profile_history(updates))


def test_pair_requests_are_answered_once_across_restarts(spark, data_dir, scratch):
    from amicus.operators.graph import friend_edges, list_sizes
    from amicus.streaming import request_stream
    folder = f"{data_dir}/odd"
    lists = read_table(spark, folder, "friend_lists")
    requests = read_table(spark, folder, "pair_requests")
    staged = _land_in_parts(spark, requests, scratch, "pair_requests", "requested_at", 2)
    land, work = os.path.join(scratch, "landing"), os.path.join(scratch, "answers")
    _publish(staged[0], land, "pair_requests", 0)
    request_stream.answer_request_stream(spark, lists, read_table_stream(spark, land, "pair_requests", 1), work)
    _publish(staged[1], land, "pair_requests", 1)
    answers = request_stream.answer_request_stream(spark, lists, read_table_stream(spark, land, "pair_requests", 1), work)
    assert answers.groupBy("request_id").count().where("count > 1").count() == 0
    edges = friend_edges(lists)
    assert rows(answers) == rows(request_stream.answer_requests(requests, edges, list_sizes(edges)))


def test_event_results_do_not_depend_on_arrival_order(spark, data_dir, scratch):
    """The last deliveries land first, and some first deliveries differ from their redelivery."""
    events = read_table(spark, f"{data_dir}/odd", "friend_events")
    earlier = events.where(F.pmod("event_id", F.lit(7)) == 0).select(
        *[c for c in events.columns if c not in ("received_at", "event_type", "event_time")],
        F.lit("remove").alias("event_type"), (F.col("event_time") - F.expr("INTERVAL 1 DAY")).alias("event_time"),
        (F.col("received_at") - F.expr("INTERVAL 3 DAYS")).alias("received_at")).select(*events.columns)
    late = os.path.join(scratch, "events")
    events.unionByName(earlier.dropDuplicates(["event_id"])).write.parquet(late)
    events = spark.read.parquet(late)
    staged = _land_in_parts(spark, events, scratch, "friend_events", "received_at", 3)
    land = os.path.join(scratch, "landing")
    lists = read_table(spark, f"{data_dir}/odd", "friend_lists")
    works = [os.path.join(scratch, name) for name in ("dedup", "hourly", "pairs", "mutual")]

    def run():
        def feed():
            return read_table_stream(spark, land, "friend_events", 1)
        return (event_streams.deduplicate_events(spark, feed(), works[0]),
                event_streams.hourly_changes(spark, feed(), works[1]),
                event_streams.current_friendships(spark, lists, feed(), works[2]),
                event_streams.mutual_friends_after_events(spark, lists, feed(), works[3]))

    for i, part in enumerate((2, 0, 1)):
        _publish(staged[part], land, "friend_events", i)
        results = run()
    friends = ev.current_friendships(lists, events)
    expected = (ev.first_deliveries(events), ev.hourly_counts(ev.kept_events(events)), friends,
                ev.mutual_friends_in(friends))
    for result, right in zip(results, expected):
        assert rows(result.select(*right.columns)) == rows(right)


def test_friendship_changes_cover_only_what_came_since_the_last_run(spark, data_dir, scratch):
    events = read_table(spark, f"{data_dir}/odd", "friend_events")
    lists = read_table(spark, f"{data_dir}/odd", "friend_lists")
    staged = _land_in_parts(spark, events, scratch, "friend_events", "received_at", 2)
    land, work = os.path.join(scratch, "landing"), os.path.join(scratch, "changes")

    def run():
        return event_streams.friendship_changes(spark, lists, read_table_stream(spark, land, "friend_events"), work)

    _publish(staged[0], land, "friend_events", 0)
    run()
    _publish(staged[1], land, "friend_events", 1)
    changes = {(a, b): change for a, b, change in run().collect()}
    before = {tuple(r) for r in ev.current_friendships(lists, spark.read.parquet(staged[0])).collect()}
    after = {tuple(r) for r in ev.current_friendships(lists, events).collect()}
    assert changes == {**{p: "added" for p in after - before}, **{p: "removed" for p in before - after}}
    assert run().count() == 0


def test_feed_without_events_gives_empty_counts(spark, data_dir, tmp_path):
    feed = read_table(spark, f"{data_dir}/sf0.001", "friend_events").limit(0)
    feed.write.parquet(str(tmp_path / "friend_events.parquet"))
    stream = spark.readStream.schema(feed.schema).parquet(str(tmp_path / "friend_events.parquet"))
    assert event_streams.hourly_changes(spark, stream, str(tmp_path / "work")).count() == 0


def test_approximate_event_queries_match_exact_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    kept = ev.kept_events(read_table(spark, folder, "friend_events"))
    exact = {r["day"]: r["n"] for r in kept.select(
        F.to_date("event_time").alias("day"), F.explode(F.array("user_id", "friend_id")).alias("member"))
        .groupBy("day").agg(F.countDistinct("member").alias("n")).collect()}
    estimates = dict(event_queries.approx_daily_active_members(spark, folder).collect())
    assert estimates.keys() == exact.keys()
    assert all(abs(estimates[day] - n) <= 0.02 * n for day, n in exact.items())
    adds = {r["friend_id"]: r["count"] for r in kept.where("kind = 'add'").groupBy("friend_id").count().collect()}
    top = [tuple(r) for r in event_queries.approx_top_followed_users(spark, folder).collect()]
    assert sorted(top, key=lambda r: (-r[1], r[0])) == sorted(adds.items(), key=lambda r: (-r[1], r[0]))[:100]
