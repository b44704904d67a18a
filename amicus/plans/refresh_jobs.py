"""Jobs that renew several stored tables and put them in force at once: the nightly refresh, which merges
both uploads and replays both change feeds, and the erasure of deleted members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus.functions.columns import age_years, birth_date, event_kind
from amicus.operators import events, profiles
from amicus.operators.graph import both_directions, listed_ids
from amicus.plans.common import REPORT_AS_OF
from amicus.plans.event_queries import REPLAY_CTE
from amicus.plans.text_jobs import FRIEND_LINES_CTE, PROFILE_LINES_CTE, merge_friend_lists
from amicus.session import materialize, new_work_dir
from amicus.sources import text
from amicus.sources.table_set import TableSet
from amicus.sources.tables import PROFILE_FIELDS, read_table

_FIELDS = ", ".join(PROFILE_FIELDS)

NIGHTLY_REFRESH_JOB_SQL = f"""
WITH {FRIEND_LINES_CTE}, {PROFILE_LINES_CTE},
edges AS (
  SELECT DISTINCT user_id, fid AS friend_id FROM (
    SELECT user_id, unnest(friends) AS fid FROM uploaded
    UNION ALL SELECT user_id, unnest(friends) FROM friend_lists WHERE user_id NOT IN (SELECT user_id FROM uploaded)
  ) WHERE fid IS NOT NULL
), {REPLAY_CTE},
base AS (
  SELECT user_id, {_FIELDS} FROM pkept
  UNION ALL
  SELECT user_id, {_FIELDS} FROM (
    SELECT * FROM user_profiles QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
  ) WHERE user_id NOT IN (SELECT user_id FROM pkept)
),
edits AS (SELECT *, lower(trim(op)) AS kind FROM profile_updates
          QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1),
decisive AS (SELECT * FROM edits WHERE kind IN ('upsert', 'delete')
             QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1),
now AS (
  SELECT user_id, {_FIELDS} FROM decisive WHERE kind = 'upsert'
  UNION ALL SELECT user_id, {_FIELDS} FROM base WHERE user_id NOT IN (SELECT user_id FROM decisive)
),
aged AS (
  SELECT user_id, trunc(date_diff('day',
           CASE WHEN regexp_full_match(trim(dob), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN try_strptime(trim(dob), '%m/%d/%Y')::DATE END, DATE '{REPORT_AS_OF}') / 365)::BIGINT AS age
  FROM now
),
sides AS (SELECT user_a AS u, user_b AS v FROM after UNION ALL SELECT user_b, user_a FROM after),
summed AS (SELECT u, count(*)::BIGINT AS friends, max(coalesce(age, 0))::BIGINT AS oldest
           FROM sides LEFT JOIN aged ON user_id = v GROUP BY u)
SELECT user_id, first_name, last_name, address, city, state, coalesce(friends, 0)::BIGINT AS friends, oldest AS max_friend_age
FROM now LEFT JOIN summed ON u = user_id
"""


MEMBER_ERASURE_JOB_SQL = """
WITH firsts AS (SELECT *, lower(trim(op)) AS kind FROM profile_updates
                QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1),
last AS (SELECT * FROM firsts WHERE kind IN ('upsert', 'delete')
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1),
gone AS (SELECT user_id, updated_at FROM last WHERE kind = 'delete'),
listed AS (SELECT DISTINCT user_id, unnest(friends) AS friend FROM friend_lists)
SELECT g.user_id, g.updated_at AT TIME ZONE 'UTC' AS deleted_at,
       (SELECT count(*) FROM listed l WHERE l.friend = g.user_id AND l.user_id <> g.user_id) AS listed_by,
       (SELECT count(*) FROM friend_lists l WHERE l.user_id = g.user_id) AS list_rows,
       (SELECT count(*) FROM user_profiles p WHERE p.user_id = g.user_id) AS profile_rows,
       (SELECT count(*) FROM profile_updates u WHERE u.user_id = g.user_id AND lower(trim(u.op)) = 'upsert') AS upsert_rows,
       (SELECT count(*) FROM friend_events e WHERE e.user_id = g.user_id OR e.friend_id = g.user_id) AS event_rows,
       (SELECT count(*) FROM pair_requests r WHERE r.user_a = g.user_id OR r.user_b = g.user_id) AS request_rows
FROM gone g
"""


def member_summary(friendships: DataFrame, members: DataFrame, as_of=None) -> DataFrame:
    """Name, home, number of friends and the oldest friend's age of every member with a profile.

    A friend without a profile or a readable birth date counts with age 0.
    """
    ages = members.select(F.col("user_id").alias("friend_id"), age_years(birth_date("dob"), as_of).alias("age"))
    counted = (both_directions(friendships).join(ages, "friend_id", "left").groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("friends"), F.max(F.coalesce("age", F.lit(0))).alias("max_friend_age")))
    return members.join(counted, "user_id", "left").select(
        "user_id", "first_name", "last_name", "address", "city", "state",
        F.coalesce("friends", F.lit(0)).alias("friends"), "max_friend_age")


def run_nightly_refresh(spark: SparkSession, path: str, friend_lists: DataFrame, user_profiles: DataFrame,
                        friend_list_lines: DataFrame, profile_lines: DataFrame, friend_events: DataFrame,
                        profile_updates: DataFrame, as_of=None) -> TableSet:
    """Write ``friendships``, ``profiles``, ``member_summary`` and the rejected lines of both uploads.

    The uploads come first, then the feeds are replayed onto them. The five tables under ``path`` change
    together: readers keep the last refresh until this one is complete, and a run that stopped can
    simply be started again.
    """
    listed, filed = text.parse_friend_list_lines(friend_list_lines), text.parse_profile_lines(profile_lines)
    lists = merge_friend_lists(friend_lists, text.accepted_friend_lists(listed))
    friendships = materialize(events.current_friendships(lists, friend_events))
    base = profiles.upsert_profiles(user_profiles, text.accepted_profiles(filed))
    members = materialize(profiles.merge_edits(base, profiles.decisive_edits(profile_updates)))
    tables = TableSet(spark, path)
    tables.commit({
        "friendships": friendships, "profiles": members, "member_summary": member_summary(friendships, members, as_of),
        "rejected_friend_list_lines": text.rejected_lines(listed), "rejected_profile_lines": text.rejected_lines(filed)})
    return tables


def nightly_refresh_job(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF, work_dir: str | None = None) -> DataFrame:
    """Refresh the tables kept in ``work_dir`` from the folder's tables and return the member summary."""
    names = ("friend_lists", "user_profiles", "friend_list_lines", "profile_lines", "friend_events", "profile_updates")
    tables = run_nightly_refresh(spark, work_dir or new_work_dir(spark, "nightly-refresh"),
                                 *(read_table(spark, folder, name) for name in names), as_of)
    return tables.read("member_summary")


ERASED_TABLES = ("friend_lists", "user_profiles", "profile_updates", "friend_events", "pair_requests")


def _erasure_report(erased: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """How much each erased member had in the tables; every count is added up before members are looked up."""
    entries = listed_ids(tables["friend_lists"]).where("user_id <> friend_id").distinct()
    upserts = tables["profile_updates"].where(event_kind("op") == profiles.UPSERT)
    named = {"listed_by": entries.select(F.col("friend_id").alias("user_id")), "list_rows": tables["friend_lists"],
             "profile_rows": tables["user_profiles"], "upsert_rows": upserts}
    for count, table, a, b in (("event_rows", "friend_events", "user_id", "friend_id"), ("request_rows", "pair_requests", "user_a", "user_b")):
        named[count] = tables[table].select(F.explode(F.array_distinct(F.array(a, b))).alias("user_id"))
    report = erased
    for count, rows in named.items():
        report = report.join(rows.groupBy("user_id").agg(F.count(F.lit(1)).alias(count)), "user_id", "left")
    return report.select("user_id", "deleted_at", *(F.coalesce(x, F.lit(0)).alias(x) for x in named))


def _without_ids(friend_lists: DataFrame, erased: DataFrame) -> DataFrame:
    """Lists without the erased ids; the lists themselves stay, as do their other entries and their order."""
    rows = materialize(friend_lists.withColumn("_row", F.monotonically_increasing_id()))
    gone = (rows.select("_row", F.explode("friends").alias("user_id")).join(erased.select("user_id"), "user_id", "left_semi")
            .groupBy("_row").agg(F.collect_set("user_id").alias("_gone")))
    left = F.filter("friends", lambda x: x.isNull() | ~F.array_contains("_gone", x))
    return rows.join(gone, "_row", "left").select(
        "user_id", F.when(F.col("_gone").isNull(), F.col("friends")).otherwise(left).alias("friends"))


def run_member_erasure(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> TableSet:
    """Write the ``ERASED_TABLES`` anew without deleted members, and ``erasure_report`` with what each had.

    A member is erased if the last edit of their profile is a delete. Their delete edits stay, so that replaying
    the edits still deletes them. The tables under ``path`` change together.
    """
    last = profiles.decisive_edits(tables["profile_updates"])
    erased = materialize(last.where(F.col("op") == profiles.DELETE).select("user_id", F.col("updated_at").alias("deleted_at")))

    def unnamed(table: str, *members: str) -> DataFrame:
        left = tables[table]
        for member in members:
            left = left.join(erased.select(F.col("user_id").alias(member)), member, "left_anti")
        return left.select(*tables[table].columns)

    deletes = tables["profile_updates"].where(event_kind("op") == profiles.DELETE).join(erased, "user_id", "left_semi")
    written = TableSet(spark, path)
    written.commit({
        "friend_lists": _without_ids(unnamed("friend_lists", "user_id"), erased),
        "user_profiles": unnamed("user_profiles", "user_id"),
        "profile_updates": unnamed("profile_updates", "user_id").unionByName(deletes.select(*tables["profile_updates"].columns)),
        "friend_events": unnamed("friend_events", "user_id", "friend_id"),
        "pair_requests": unnamed("pair_requests", "user_a", "user_b"),
        "erasure_report": _erasure_report(erased, tables)})
    return written


def member_erasure_job(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Erase deleted members from the folder's tables, written anew to ``work_dir``, and return the report."""
    tables = {name: read_table(spark, folder, name) for name in ERASED_TABLES}
    return run_member_erasure(spark, work_dir or new_work_dir(spark, "member-erasure"), tables).read("erasure_report")
