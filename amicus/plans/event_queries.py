"""Queries over the change feeds: friendship events, profile edits and pair requests.

Queries that the feeds define as streams run as Structured Streaming jobs over the table's
files (every available file, then stop) and return the resulting table. Their progress and
ledgers live in ``work_dir``: give an earlier run's folder to read only what has arrived since.
Without one, a fresh folder under the session's checkpoint root is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus.operators import events as ev
from amicus.operators import history, mutual_table
from amicus.plans.graph_queries import EDGES_CTE, PAIRS_CTE
from amicus.plans.profile_queries import APPLY_PROFILE_UPDATES_SQL
from amicus.session import new_work_dir
from amicus.sources.sinks import publish
from amicus.sources.tables import read_table, read_table_stream
from amicus.streaming import event_streams, profile_stream, request_stream

# --- reference SQL building blocks (DuckDB) -------------------------------------------------
# Earliest delivery per event, then only changes between two members of a known type.
FIRST_DELIVERY_CTE = """
firsts AS (
  SELECT * FROM friend_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)"""
KEPT_CTE = f"""
{FIRST_DELIVERY_CTE},
kept AS (
  SELECT *, lower(trim(event_type)) AS kind, (event_time AT TIME ZONE 'UTC')::DATE AS day
  FROM firsts
  WHERE friend_id IS NOT NULL AND user_id <> friend_id AND lower(trim(event_type)) IN ('add', 'remove')
)"""
def _after_cte(kept: str, after: str) -> str:
    """The friend pairs ``after`` that the events in ``kept`` make of ``pairs``."""
    return f"""
{after}_decided AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b, kind = 'add' AS is_friend
  FROM {kept}
  QUALIFY row_number() OVER (PARTITION BY least(user_id, friend_id), greatest(user_id, friend_id)
                             ORDER BY event_time DESC, event_id DESC) = 1
),
{after} AS (
  SELECT user_a, user_b FROM pairs WHERE (user_a, user_b) NOT IN (SELECT (user_a, user_b) FROM {after}_decided)
  UNION
  SELECT user_a, user_b FROM {after}_decided WHERE is_friend
)"""


REPLAY_CTE = f"{PAIRS_CTE}, {KEPT_CTE}, {_after_cte('kept', 'after')}"
AFTER_EVENTS_CTE = f"{EDGES_CTE}, {REPLAY_CTE}"

FRIEND_EVENT_DEDUP_SQL = f"""
WITH {FIRST_DELIVERY_CTE}
SELECT event_id, user_id, friend_id, event_type, channel,
       event_time AT TIME ZONE 'UTC' AS event_time, received_at AT TIME ZONE 'UTC' AS received_at
FROM firsts
"""

CURRENT_FRIENDSHIPS_FROM_EVENTS_SQL = f"WITH {AFTER_EVENTS_CTE} SELECT user_a, user_b FROM after"

MUTUAL_FRIENDS_AFTER_EVENTS_SQL = f"""
WITH {AFTER_EVENTS_CTE},
nb AS (SELECT user_a AS u, user_b AS v FROM after UNION ALL SELECT user_b, user_a FROM after)
SELECT p.user_a, p.user_b, list_sort(list(x.v)) AS mutual
FROM after p JOIN nb x ON x.u = p.user_a JOIN nb y ON y.u = p.user_b AND y.v = x.v
GROUP BY p.user_a, p.user_b
"""

def _mutual_cte(friends: str, mutual: str) -> str:
    return f"""
{mutual}_sides AS (SELECT user_a AS u, user_b AS v FROM {friends} UNION ALL SELECT user_b, user_a FROM {friends}),
{mutual} AS (
  SELECT p.user_a, p.user_b, list_sort(list(x.v)) AS mutual
  FROM {friends} p JOIN {mutual}_sides x ON x.u = p.user_a JOIN {mutual}_sides y ON y.u = p.user_b AND y.v = x.v
  GROUP BY p.user_a, p.user_b
)"""


# The last day of the feed arrives as a batch of its own.
BATCH_SINCE = "2026-12-31 00:00:00+00:00"
MUTUAL_FRIENDS_INCREMENTAL_SQL = f"""
WITH {AFTER_EVENTS_CTE},
early AS (SELECT * FROM kept WHERE received_at < TIMESTAMPTZ '{BATCH_SINCE}'),
{_after_cte("early", "before")}, {_mutual_cte("before", "previous")}, {_mutual_cte("after", "current")}
SELECT c.user_a, c.user_b, c.mutual, p.mutual IS DISTINCT FROM c.mutual AS refreshed
FROM current c LEFT JOIN previous p USING (user_a, user_b)
"""

# Every change of a pair's state, then each friendship with the change that ends it.
HISTORY_CTE = f"""
{EDGES_CTE}, {PAIRS_CTE}, {KEPT_CTE},
states AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b, event_time, kind = 'add' AS is_friend
  FROM kept
  QUALIFY row_number() OVER (PARTITION BY least(user_id, friend_id), greatest(user_id, friend_id), event_time
                             ORDER BY event_id DESC) = 1
  UNION ALL SELECT user_a, user_b, NULL, true FROM pairs
),
changes AS (
  SELECT * FROM states
  QUALIFY is_friend <> coalesce(lag(is_friend) OVER (PARTITION BY user_a, user_b ORDER BY event_time NULLS FIRST), false)
),
closed AS (
  SELECT *, lead(event_time) OVER (PARTITION BY user_a, user_b ORDER BY event_time NULLS FIRST) AS until FROM changes
),
history AS (SELECT user_a, user_b, event_time AS since, until FROM closed WHERE is_friend)"""

FRIENDSHIP_HISTORY_SQL = f"""
WITH {HISTORY_CTE}
SELECT user_a, user_b, row_number() OVER (PARTITION BY user_a, user_b ORDER BY since NULLS FIRST)::BIGINT AS period,
       since AT TIME ZONE 'UTC' AS friends_from, until AT TIME ZONE 'UTC' AS friends_until
FROM history
"""

MUTUAL_FRIENDS_AT_REQUEST_TIME_SQL = f"""
WITH {HISTORY_CTE},
asked AS (SELECT request_id, least(user_a, user_b) AS a, greatest(user_a, user_b) AS b, requested_at AS t
          FROM pair_requests WHERE user_b IS NOT NULL AND user_a <> user_b),
sides AS (SELECT user_a AS u, user_b AS v, coalesce(since, '-infinity') AS since, coalesce(until, 'infinity') AS until FROM history
          UNION ALL SELECT user_b, user_a, coalesce(since, '-infinity'), coalesce(until, 'infinity') FROM history)
SELECT request_id, a AS user_a, b AS user_b, list_sort(list(x.v)) AS mutual
FROM asked
JOIN sides p ON p.u = a AND p.v = b AND p.since <= t AND t < p.until
JOIN sides x ON x.u = a AND x.since <= t AND t < x.until
JOIN sides y ON y.u = b AND y.v = x.v AND y.since <= t AND t < y.until
GROUP BY 1, 2, 3
"""

# The largest group comes from its members' smallest reachable id, month by month.
MONTHLY_NETWORK_REPORT_JOB_SQL = f"""
WITH RECURSIVE {HISTORY_CTE},
months AS (SELECT DISTINCT date_trunc('month', event_time AT TIME ZONE 'UTC')::DATE AS month FROM kept),
numbered AS (SELECT month, row_number() OVER (ORDER BY month) AS n,
                    (month + INTERVAL 1 MONTH)::TIMESTAMP AT TIME ZONE 'UTC' AS over FROM months),
held AS (
  SELECT user_a, user_b, n FROM history JOIN numbered ON coalesce(since < over, true) AND coalesce(until >= over, true)
  UNION ALL SELECT user_a, user_b, 0 FROM pairs
),
sides AS (SELECT n, user_a AS u, user_b AS v FROM held WHERE n > 0 UNION ALL SELECT n, user_b, user_a FROM held WHERE n > 0),
reach AS (SELECT DISTINCT n, u, u AS r FROM sides UNION SELECT s.n, s.v, reach.r FROM reach JOIN sides s ON s.n = reach.n AND s.u = reach.u
          WHERE reach.r < s.v),
groups AS (SELECT n, low, count(*) AS size FROM (SELECT n, u, min(r) AS low FROM reach GROUP BY n, u) GROUP BY n, low),
gains AS (SELECT h.n, count(*) AS gained FROM held h ANTI JOIN (SELECT user_a, user_b, n + 1 AS n FROM held) p USING (user_a, user_b, n)
          WHERE h.n > 0 GROUP BY h.n),
losses AS (SELECT p.n, count(*) AS lost FROM (SELECT user_a, user_b, n + 1 AS n FROM held) p ANTI JOIN held h USING (user_a, user_b, n) GROUP BY p.n)
SELECT month, (SELECT count(*) FROM held h WHERE h.n = m.n)::BIGINT AS friendships,
       coalesce((SELECT sum(size) FROM groups g WHERE g.n = m.n), 0)::BIGINT AS members,
       coalesce((SELECT max(size) FROM groups g WHERE g.n = m.n), 0)::BIGINT AS largest_group,
       coalesce(gained, 0)::BIGINT AS gained, coalesce(lost, 0)::BIGINT AS lost
FROM numbered m LEFT JOIN gains USING (n) LEFT JOIN losses USING (n)
"""

NEW_FRIENDSHIPS_PER_HOUR_SQL = f"""
WITH {KEPT_CTE}
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AS window_start,
       count(*) FILTER (WHERE kind = 'add')::BIGINT AS adds,
       count(*) FILTER (WHERE kind = 'remove')::BIGINT AS removes
FROM kept GROUP BY 1
"""

DAILY_FRIEND_CHANGES_PER_USER_SQL = f"""
WITH {KEPT_CTE},
inv AS (SELECT user_id AS m, day, kind FROM kept UNION ALL SELECT friend_id, day, kind FROM kept)
SELECT m AS user_id, day,
       count(*) FILTER (WHERE kind = 'add')::BIGINT AS adds,
       count(*) FILTER (WHERE kind = 'remove')::BIGINT AS removes
FROM inv GROUP BY 1, 2
"""

TOP_FOLLOWED_USERS_DAILY_SQL = f"""
WITH {KEPT_CTE},
c AS (SELECT day, friend_id, count(*)::BIGINT AS adds FROM kept WHERE kind = 'add' GROUP BY 1, 2)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY adds DESC, friend_id)::BIGINT AS rank, friend_id, adds
FROM c QUALIFY rank <= 10
"""

LATE_FRIEND_EVENTS_SQL = f"""
WITH {FIRST_DELIVERY_CTE}
SELECT event_id, event_time AT TIME ZONE 'UTC' AS event_time, received_at AT TIME ZONE 'UTC' AS received_at,
       (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM firsts WHERE received_at > event_time + INTERVAL 1 HOUR
"""

PAIR_REQUEST_ANSWERS_STREAM_SQL = f"""
WITH {EDGES_CTE},
asked AS (SELECT request_id, least(user_a, user_b) AS a, greatest(user_a, user_b) AS b
          FROM pair_requests WHERE user_b IS NOT NULL)
SELECT r.request_id, r.a AS user_a, r.b AS user_b,
       (r.a <> r.b AND EXISTS (SELECT 1 FROM edges e WHERE e.user_id = r.a AND e.friend_id = r.b)
                   AND EXISTS (SELECT 1 FROM edges e WHERE e.user_id = r.b AND e.friend_id = r.a)) AS are_friends,
       CASE WHEN r.a = r.b THEN 0 ELSE
         (SELECT count(*) FROM edges x JOIN edges y ON x.friend_id = y.friend_id
          WHERE x.user_id = r.a AND y.user_id = r.b) END::BIGINT AS mutual_count
FROM asked r
"""

PROFILE_UPDATES_STREAM_UPSERT_SQL = APPLY_PROFILE_UPDATES_SQL


def _events_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_stream(spark, folder, "friend_events")


def friend_event_dedup(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The event stream without redeliveries."""
    return event_streams.deduplicate_events(spark, _events_stream(spark, folder),
                                            work_dir or new_work_dir(spark, "event-dedup"))


def current_friendships_from_events(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Friendships after replaying the event stream onto the stored lists."""
    return event_streams.current_friendships(spark, read_table(spark, folder, "friend_lists"),
                                             _events_stream(spark, folder), work_dir or new_work_dir(spark, "replay"))


def new_friendships_per_hour(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Hourly adds and removes by event time."""
    return event_streams.hourly_changes(spark, _events_stream(spark, folder),
                                        work_dir or new_work_dir(spark, "hourly"))


def daily_friend_changes_per_user(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Adds and removes per member and day."""
    return event_streams.daily_changes_per_member(spark, _events_stream(spark, folder),
                                                  work_dir or new_work_dir(spark, "daily"))


def top_followed_users_daily(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Per day, the ten members most often added as a friend."""
    return event_streams.top_followed_daily(spark, _events_stream(spark, folder),
                                            work_dir or new_work_dir(spark, "followed"))


def approx_daily_active_members(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Estimated distinct members changing friendships per day, from streamed sketches."""
    return event_streams.daily_active_members(spark, _events_stream(spark, folder),
                                              work_dir or new_work_dir(spark, "active"))


def approx_top_followed_users(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred members most often added as a friend, with their add counts."""
    return ev.top_followed(ev.kept_events(read_table(spark, folder, "friend_events")), 100)


def late_friend_events(spark: SparkSession, folder: str, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Events first delivered more than an hour after they happened."""
    return ev.late_events(read_table(spark, folder, "friend_events"), max_delay_seconds)


def mutual_friends_after_events(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Mutual friends in the friendship set that results from streaming the event feed onto the
    stored lists, refreshed per batch for the pairs whose friendships changed."""
    return event_streams.mutual_friends_after_events(
        spark, read_table(spark, folder, "friend_lists"), _events_stream(spark, folder),
        work_dir or new_work_dir(spark, "mutual-after-events"))


def pair_request_answers_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Answer each streamed pair request: friends or not, and the shared list size."""
    return request_stream.answer_request_stream(
        spark, read_table(spark, folder, "friend_lists"), read_table_stream(spark, folder, "pair_requests"),
        work_dir or new_work_dir(spark, "requests"))


def profile_updates_stream_upsert(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Profiles after streaming the change feed into them."""
    return profile_stream.upsert_profile_stream(
        spark, read_table(spark, folder, "user_profiles"), read_table_stream(spark, folder, "profile_updates"),
        work_dir or new_work_dir(spark, "profile-upsert"))


def friendship_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every period during which two members were friends."""
    return history.friendship_history(read_table(spark, folder, "friend_lists"), read_table(spark, folder, "friend_events"))


def mutual_friends_at_request_time(spark: SparkSession, folder: str) -> DataFrame:
    """For every logged pair request, the mutual friends the two members had when it was asked."""
    return history.mutual_friends_at_request_time(
        *(read_table(spark, folder, name) for name in ("friend_lists", "friend_events", "pair_requests")))


def mutual_friends_incremental(spark: SparkSession, folder: str, since: str = BATCH_SINCE) -> DataFrame:
    """Store the mutual friends as of ``since``, apply the events received from then on as one batch,
    and return the stored table with the lists that the batch changed marked."""
    events = read_table(spark, folder, "friend_events")
    early = F.col("received_at") < F.lit(since).cast("timestamp")
    tables = mutual_table.create_mutual_table(spark, new_work_dir(spark, "mutual-friends"),
                                              read_table(spark, folder, "friend_lists"), events.where(early))
    mutual_table.update_mutual_table(tables, events.where(~early))
    return mutual_table.read_mutual_table(tables)


def monthly_network_report_job(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Write a report of how the network grew month by month, and return it."""
    lists, events = read_table(spark, folder, "friend_lists"), read_table(spark, folder, "friend_events")
    path = output_path or new_work_dir(spark, "monthly-report")
    publish(spark, path, history.monthly_report(history.friendship_history(lists, events), ev.kept_events(events)).write.parquet)
    return spark.read.parquet(path)
