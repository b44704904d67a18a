"""Jobs over the text uploads: readers with quarantine, upserts into the stored tables, and the
four end-to-end report jobs.

Each report job exists twice: as a query returning its report lines from an uploaded-lines
table, and as a batch job (``run_*``) taking input and output locations, which validates every
line, writes the rejected ones to ``<out>/rejected`` with their reason, writes the report, and
returns the line counts. ``python -m amicus.plans.text_jobs --help`` runs them from a shell.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus.operators import ages, events, graph, mutual, profiles
from amicus.plans.common import REPORT_AS_OF
from amicus.plans.event_queries import AFTER_EVENTS_CTE
from amicus.operators.mutual import requested_pairs
from amicus.session import new_work_dir
from amicus.sources import sinks, text
from amicus.sources.tables import read_table

# --- reference SQL building blocks (DuckDB) -------------------------------------------------
# Friend-list lines: TAB fields without trailing empties, comma tokens trimmed, ids validated.
FRIEND_LINES_CTE = r"""
fsplit AS (
  SELECT line_no, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fields
  FROM friend_list_lines
),
ftok AS (
  SELECT *, CASE WHEN len(fields) = 2
                 THEN list_filter(list_transform(string_split(fields[2], ','), lambda x: trim(x, ' ')), lambda x: x <> '')
            END AS toks
  FROM fsplit
),
fparsed AS (
  SELECT line_no, line, toks,
         CASE WHEN len(fields) <> 2 THEN 'field_count'
              WHEN NOT (regexp_full_match(fields[1], '[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL
                        AND coalesce(list_bool_and(list_transform(toks,
                              lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)), true))
              THEN 'bad_id' END AS reason,
         TRY_CAST(fields[1] AS BIGINT) AS user_id
  FROM ftok
),
uploaded AS (
  SELECT user_id, list_sort(list_distinct(flatten(list(list_transform(toks, lambda x: x::BIGINT))))) AS friends
  FROM fparsed WHERE reason IS NULL GROUP BY user_id
),
up_edges AS (SELECT DISTINCT user_id, unnest(friends) AS friend_id FROM uploaded),
up_pairs AS (
  SELECT e1.user_id AS user_a, e1.friend_id AS user_b
  FROM up_edges e1 JOIN up_edges e2 ON e1.user_id = e2.friend_id AND e1.friend_id = e2.user_id
  WHERE e1.user_id < e1.friend_id
),
up_mutual AS (
  SELECT p.user_a, p.user_b, list_sort(list(x.friend_id)) AS mutual
  FROM up_pairs p JOIN up_edges x ON x.user_id = p.user_a
  JOIN up_edges y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
  GROUP BY 1, 2
)"""
# Profile lines: comma fields without trailing empties; ten fields and a numeric id are kept.
PROFILE_LINES_CTE = r"""
psplit AS (
  SELECT line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM profile_lines
),
pparsed AS (
  SELECT line_no, line, f,
         CASE WHEN len(f) <> 10 THEN 'field_count'
              WHEN NOT (regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) THEN 'bad_id'
         END AS reason
  FROM psplit
),
pkept AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, f[2] AS first_name, f[3] AS last_name, f[4] AS address,
         f[5] AS city, f[6] AS state, f[7] AS zipcode, f[8] AS country, f[9] AS username, f[10] AS dob, line_no
  FROM pparsed WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(f[1] AS BIGINT) ORDER BY line_no DESC) = 1
)"""

READ_FRIEND_LIST_LINES_SQL = f"WITH {FRIEND_LINES_CTE} SELECT user_id, friends FROM uploaded"

REJECTED_FRIEND_LIST_LINES_SQL = f"WITH {FRIEND_LINES_CTE} SELECT line_no, line, reason FROM fparsed WHERE reason IS NOT NULL"

READ_PROFILE_LINES_SQL = f"WITH {PROFILE_LINES_CTE} SELECT * FROM pkept"

REJECTED_PROFILE_LINES_SQL = f"WITH {PROFILE_LINES_CTE} SELECT line_no, line, reason FROM pparsed WHERE reason IS NOT NULL"

UPSERT_FRIEND_LISTS_SQL = f"""
WITH {FRIEND_LINES_CTE},
stored AS (
  SELECT user_id, list_sort(list_distinct(list_filter(flatten(list(coalesce(friends, []))), lambda x: x IS NOT NULL))) AS friends
  FROM friend_lists GROUP BY user_id
)
SELECT user_id, friends FROM uploaded
UNION ALL
SELECT user_id, friends FROM stored WHERE user_id NOT IN (SELECT user_id FROM uploaded)
"""

UPSERT_PROFILES_FROM_LINES_SQL = f"""
WITH {PROFILE_LINES_CTE},
cur AS (SELECT * FROM user_profiles QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1)
SELECT user_id, first_name, last_name, address, city, state, zipcode, country, username, dob, 'upload' AS source
FROM pkept
UNION ALL
SELECT user_id, first_name, last_name, address, city, state, zipcode, country, username, dob, 'stored'
FROM cur WHERE user_id NOT IN (SELECT user_id FROM pkept)
"""

MUTUAL_FRIENDS_REPORT_JOB_SQL = f"""
WITH {FRIEND_LINES_CTE}
SELECT user_a::VARCHAR || ' , ' || user_b::VARCHAR || chr(9) || list_aggregate(list_transform(mutual, lambda x: x::VARCHAR || ' '), 'string_agg', '') AS line
FROM up_mutual
"""

# The pair a one-pair upload job answers: the upload's friend pair requested most (ties: smallest ids).
UPLOAD_PAIR_CTE = """
target AS (
  SELECT p.user_a AS a, p.user_b AS b
  FROM up_pairs p
  LEFT JOIN (SELECT least(user_a, user_b) AS a, greatest(user_a, user_b) AS b, count(*) AS n
             FROM pair_requests WHERE user_b IS NOT NULL GROUP BY 1, 2) r
    ON r.a = p.user_a AND r.b = p.user_b
  ORDER BY coalesce(r.n, 0) DESC, p.user_a, p.user_b
  LIMIT 1
)"""

PAIR_MUTUAL_FRIENDS_REPORT_JOB_SQL = f"""
WITH {FRIEND_LINES_CTE}, {UPLOAD_PAIR_CTE}
SELECT m.user_a::VARCHAR || ' , ' || m.user_b::VARCHAR || chr(9) || array_to_string(m.mutual, ',') AS line
FROM up_mutual m JOIN target t ON m.user_a = t.a AND m.user_b = t.b
"""

PAIR_FRIEND_PROFILES_REPORT_JOB_SQL = f"""
WITH {FRIEND_LINES_CTE}, {PROFILE_LINES_CTE}, {UPLOAD_PAIR_CTE},
hit AS (
  SELECT m.user_a, m.user_b, unnest(m.mutual) AS member_id
  FROM up_mutual m JOIN target t ON m.user_a = t.a AND m.user_b = t.b
)
SELECT h.user_a::VARCHAR || ' , ' || h.user_b::VARCHAR || chr(9)
       || string_agg('[ ' || p.first_name || ' ' || p.last_name || ':' || p.dob || ' ]', ',' ORDER BY p.user_id) AS line
FROM hit h JOIN pkept p ON p.user_id = h.member_id
GROUP BY h.user_a, h.user_b
"""

FRIEND_AGE_RANKING_REPORT_JOB_SQL = f"""
WITH {FRIEND_LINES_CTE}, {PROFILE_LINES_CTE},
aged AS (
  SELECT user_id,
         coalesce(trunc(date_diff('day',
           CASE WHEN regexp_full_match(trim(dob), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN try_strptime(trim(dob), '%m/%d/%Y')::DATE END,
           DATE '{REPORT_AS_OF}') / 365), 0)::BIGINT AS age
  FROM pkept
),
scores AS (
  SELECT e.user_id, max(coalesce(a.age, 0))::BIGINT AS score
  FROM up_edges e LEFT JOIN aged a ON a.user_id = e.friend_id GROUP BY e.user_id
),
top AS (SELECT * FROM scores ORDER BY score DESC, user_id LIMIT 10)
SELECT t.user_id::VARCHAR || ',' || p.address || ',' || p.city || ',' || p.state || ',' || t.score::VARCHAR || chr(9) AS line
FROM top t JOIN pkept p USING (user_id)
"""


# --- readers --------------------------------------------------------------------------------

FRIEND_LIST_EXPORT_JOB_SQL = f"""
WITH {AFTER_EVENTS_CTE},
sides AS (SELECT user_a AS u, user_b AS v FROM after UNION ALL SELECT user_b, user_a FROM after)
SELECT u::VARCHAR || chr(9) || string_agg(v::VARCHAR, ',' ORDER BY v) AS line FROM sides GROUP BY u
"""


def friend_lists_from_lines(lines: DataFrame) -> DataFrame:
    """Accepted friend-list upload lines as one de-duplicated list per member."""
    return text.accepted_friend_lists(text.parse_friend_list_lines(lines))


def profiles_from_lines(lines: DataFrame) -> DataFrame:
    """Kept profile upload lines as one profile per id (highest line number wins)."""
    return text.accepted_profiles(text.parse_profile_lines(lines))


def read_friend_list_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The friend-list upload parsed into typed, de-duplicated lists."""
    return friend_lists_from_lines(read_table(spark, folder, "friend_list_lines"))


def rejected_friend_list_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Friend-list upload lines the reader does not accept, with the reason."""
    return text.rejected_lines(text.parse_friend_list_lines(read_table(spark, folder, "friend_list_lines")))


def read_profile_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The profile upload parsed into one profile per id."""
    return profiles_from_lines(read_table(spark, folder, "profile_lines"))


def rejected_profile_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Profile upload lines the reader does not accept, with the reason."""
    return text.rejected_lines(text.parse_profile_lines(read_table(spark, folder, "profile_lines")))


# --- upserts --------------------------------------------------------------------------------

def merge_friend_lists(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Stored lists with each uploaded member's list replacing all of their stored rows.

    Stored lists are rebuilt as distinct ids per member (``collect_set`` reduces map-side);
    members whose rows are all null or empty keep an empty list.
    """
    ids = stored.select("user_id", F.explode_outer("friends").alias("friend_id"))
    kept = (ids.join(uploaded.select("user_id"), "user_id", "left_anti")
            .groupBy("user_id").agg(F.array_sort(F.collect_set("friend_id")).alias("friends")))
    return kept.unionByName(uploaded.select("user_id", "friends"))


def upsert_friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Friend lists after merging the upload into the stored table."""
    return merge_friend_lists(read_table(spark, folder, "friend_lists"), read_friend_list_lines(spark, folder))


def upsert_profiles_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current profiles after merging the profile upload."""
    return profiles.upsert_profiles(read_table(spark, folder, "user_profiles"), read_profile_lines(spark, folder))


def write_table(df: DataFrame, path: str) -> None:
    """Write a merged table as a new Parquet table (an existing folder is an error)."""
    sinks.publish(df.sparkSession, path, df.write.parquet)


# --- report plans ---------------------------------------------------------------------------

def mutual_friends_report(lines: DataFrame) -> DataFrame:
    """Report lines ``a , b<TAB>id id `` for every friend pair sharing ids, with pair keys."""
    return sinks.mutual_friends_lines(mutual.mutual_friends(friend_lists_from_lines(lines)), "space")


def pair_mutual_friends_report(lines: DataFrame, a: int, b: int) -> DataFrame:
    """Zero or one line ``a , b<TAB>id,id`` for one pair."""
    lists = friend_lists_from_lines(lines)
    return sinks.mutual_friends_lines(mutual.mutual_friends_of_pair(lists, a, b), "comma")


def pair_friend_profiles_report(lines: DataFrame, profile_lines: DataFrame, a: int, b: int) -> DataFrame:
    """Zero or one line ``a , b<TAB>[ First Last:dob ],...`` for one pair."""
    lists = friend_lists_from_lines(lines)
    kept = profiles_from_lines(profile_lines)
    return sinks.friend_profile_lines(mutual.mutual_friend_profiles(lists, kept, a, b))


def friend_age_scores(lines: DataFrame, profile_lines: DataFrame, as_of=None) -> DataFrame:
    """Stage 1 of the ranking job: oldest listed friend's age per member."""
    return ages.max_friend_age(friend_lists_from_lines(lines), profiles_from_lines(profile_lines), as_of)


def friend_age_ranking_lines(scores: DataFrame, profile_lines: DataFrame, k: int = 10) -> DataFrame:
    """Stage 2 of the ranking job: top k scores with addresses, as report lines with ``rank``."""
    top = ages.top_users_by_friend_age(scores, profiles_from_lines(profile_lines), k)
    return sinks.top_user_lines(top)


# --- batch jobs -----------------------------------------------------------------------------

def _quarantine(parsed: DataFrame, out: str, strict: bool = False) -> dict:
    parsed = parsed.persist()
    if strict:
        text.require_numeric_ids(parsed)
    sinks.publish(parsed.sparkSession, f"{out}/rejected", text.rejected_lines(parsed).write.parquet, keep=True)
    counts = text.line_counts(parsed).first().asDict()
    parsed.unpersist()
    return counts


def run_mutual_friends_report(spark: SparkSession, input_path: str, output_path: str,
                              strict: bool = False) -> dict:
    """Read friend-list text, quarantine bad lines, write the all-pairs report ordered by pair.

    With ``strict`` a line with a non-numeric id fails the job instead of being quarantined.
    """
    lines = text.read_lines(spark, input_path)
    counts = _quarantine(text.parse_friend_list_lines(lines), output_path, strict)
    sinks.write_lines(mutual_friends_report(lines), f"{output_path}/report", ["user_a", "user_b"])
    return counts


def run_pair_mutual_friends_report(spark: SparkSession, input_path: str, output_path: str, a: int, b: int) -> dict:
    """Read friend-list text and write the mutual friends of one pair as one line."""
    lines = text.read_lines(spark, input_path)
    counts = _quarantine(text.parse_friend_list_lines(lines), output_path)
    sinks.write_lines(pair_mutual_friends_report(lines, a, b).coalesce(1), f"{output_path}/report")
    return counts


def run_pair_friend_profiles_report(spark: SparkSession, friends_path: str, profiles_path: str,
                                    output_path: str, a: int, b: int) -> dict:
    """Read both uploads and write one pair's mutual friends with names and birth dates."""
    lines = text.read_lines(spark, friends_path)
    plines = text.read_lines(spark, profiles_path)
    counts = {"friend_lines": _quarantine(text.parse_friend_list_lines(lines), f"{output_path}/friends"),
              "profile_lines": _quarantine(text.parse_profile_lines(plines), f"{output_path}/profiles")}
    sinks.write_lines(pair_friend_profiles_report(lines, plines, a, b).coalesce(1), f"{output_path}/report")
    return counts


def run_friend_age_ranking_stage2(spark: SparkSession, profiles_path: str | DataFrame, output_path: str,
                                  k: int = 10) -> None:
    """Stage 2 alone: read the staged ``<out>/job1`` scores and profiles, write ``<out>/job2``."""
    staged = (spark.read.csv(f"{output_path}/job1", sep="\t", schema="user_id BIGINT, max_friend_age BIGINT"))
    plines = profiles_path if isinstance(profiles_path, DataFrame) else text.read_lines(spark, profiles_path)
    sinks.write_lines(friend_age_ranking_lines(staged, plines, k), f"{output_path}/job2", ["rank"])


def run_friend_age_ranking_report(spark: SparkSession, friends_path: str | DataFrame,
                                  profiles_path: str | DataFrame, output_path: str,
                                  as_of=None, k: int = 10) -> dict:
    """Chained job: stage 1 writes ``id<TAB>age`` scores to ``<out>/job1``; stage 2 ranks them.

    Stage 2 reads only the staged scores and the profiles, so it can be rerun alone after a stop
    with ``run_friend_age_ranking_stage2``. Running the whole job again also continues from scores
    already staged: give it the same inputs, or a new output location.
    """
    lines = friends_path if isinstance(friends_path, DataFrame) else text.read_lines(spark, friends_path)
    plines = profiles_path if isinstance(profiles_path, DataFrame) else text.read_lines(spark, profiles_path)
    counts = {"friend_lines": _quarantine(text.parse_friend_list_lines(lines), f"{output_path}/friends"),
              "profile_lines": _quarantine(text.parse_profile_lines(plines), f"{output_path}/profiles")}
    scores = sinks.score_lines(friend_age_scores(lines, plines, as_of)).select("line")
    sinks.publish(spark, f"{output_path}/job1", scores.write.text, keep=True)
    run_friend_age_ranking_stage2(spark, plines, output_path, k)
    return counts


def run_read_friend_list_lines(spark: SparkSession, input_path: str, output_path: str) -> dict:
    """Parse a friend-list upload into ``<out>/lists`` (Parquet), quarantine bad lines, count lines."""
    lines = text.read_lines(spark, input_path)
    counts = _quarantine(text.parse_friend_list_lines(lines), output_path)
    write_table(friend_lists_from_lines(lines), f"{output_path}/lists")
    return counts


def run_read_profile_lines(spark: SparkSession, input_path: str | list[str], output_path: str) -> dict:
    """Import a profile upload into ``<out>/profiles`` (Parquet), quarantine bad lines, count lines.

    The upload is a file, a folder or several of them. Later files, by the numbers in their names,
    and later lines of a file replace earlier ones. Profiles and rejected lines name their file
    and their place in it.
    """
    lines = text.read_lines(spark, input_path)
    counts = _quarantine(text.parse_profile_lines(lines), output_path)
    write_table(profiles_from_lines(lines), f"{output_path}/profiles")
    return counts


def run_upsert_friend_lists(spark: SparkSession, stored_path: str, upload_path: str, output_path: str) -> dict:
    """Merge a friend-list upload into a stored friend-list table, writing ``<out>/friend_lists``.

    Only accepted lines are merged; a rerun with the same inputs writes the same table.
    """
    lines = text.read_lines(spark, upload_path)
    counts = _quarantine(text.parse_friend_list_lines(lines), output_path)
    merged = merge_friend_lists(spark.read.parquet(stored_path), friend_lists_from_lines(lines))
    write_table(merged, f"{output_path}/friend_lists")
    return counts


def run_upsert_profiles(spark: SparkSession, stored_path: str, upload_path: str, output_path: str) -> dict:
    """Merge a profile upload into a stored profile table, writing ``<out>/user_profiles``."""
    lines = text.read_lines(spark, upload_path)
    counts = _quarantine(text.parse_profile_lines(lines), output_path)
    merged = profiles.upsert_profiles(spark.read.parquet(stored_path), profiles_from_lines(lines))
    write_table(merged, f"{output_path}/user_profiles")
    return counts


def run_apply_profile_updates(spark: SparkSession, stored_path: str, updates_path: str, output_path: str) -> None:
    """Apply a profile change feed to a stored profile table, writing ``<out>/user_profiles``."""
    result = profiles.apply_profile_updates(spark.read.parquet(stored_path), spark.read.parquet(updates_path))
    write_table(result, f"{output_path}/user_profiles")


def run_profile_history(spark: SparkSession, updates_path: str, output_path: str) -> None:
    """Write the versioned profile history of a change feed to ``<out>/profile_history``."""
    write_table(profiles.profile_history(spark.read.parquet(updates_path)), f"{output_path}/profile_history")


def run_friend_list_export(friend_lists: DataFrame, friend_events: DataFrame, output_path: str) -> None:
    """Write everyone's friends after the event feed as friend-list text into a new folder."""
    friends_now = events.current_friendships(friend_lists, friend_events)
    sinks.write_lines(sinks.friend_list_lines(friends_now), output_path)


# --- named queries over the uploaded-lines tables -------------------------------------------

def most_requested_upload_pair(spark: SparkSession, folder: str) -> tuple[int, int]:
    """The friend pair of the upload that is requested most often (ties: smallest ids)."""
    lists = friend_lists_from_lines(read_table(spark, folder, "friend_list_lines"))
    pairs = graph.friendships(graph.friend_edges(lists))
    asked = (requested_pairs(read_table(spark, folder, "pair_requests"))
             .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("n")))
    row = (pairs.join(asked, ["user_a", "user_b"], "left")
           .orderBy(F.desc(F.coalesce("n", F.lit(0))), "user_a", "user_b").first())
    return (int(row["user_a"]), int(row["user_b"])) if row else (0, 0)


def mutual_friends_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The all-pairs report lines built from the friend-list upload table."""
    return mutual_friends_report(read_table(spark, folder, "friend_list_lines")).select("line")


def pair_mutual_friends_report_job(spark: SparkSession, folder: str, a: int | None = None,
                                   b: int | None = None) -> DataFrame:
    """The one-pair report line; without ``a``/``b``, for the upload's most requested pair."""
    if a is None or b is None:
        a, b = most_requested_upload_pair(spark, folder)
    return pair_mutual_friends_report(read_table(spark, folder, "friend_list_lines"), a, b).select("line")


def pair_friend_profiles_report_job(spark: SparkSession, folder: str, a: int | None = None,
                                    b: int | None = None) -> DataFrame:
    """The one-pair profile report line; without ``a``/``b``, for the upload's most requested pair."""
    if a is None or b is None:
        a, b = most_requested_upload_pair(spark, folder)
    return pair_friend_profiles_report(read_table(spark, folder, "friend_list_lines"),
                                       read_table(spark, folder, "profile_lines"), a, b).select("line")


def friend_age_ranking_report_job(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Run the chained ranking job into a fresh folder and return the stage-2 report lines."""
    out = new_work_dir(spark, "friend-age-ranking")
    run_friend_age_ranking_report(spark, read_table(spark, folder, "friend_list_lines"),
                                  read_table(spark, folder, "profile_lines"), out, as_of)
    return spark.read.text(f"{out}/job2").select(F.col("value").alias("line"))


def friend_list_export_job(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Export the current friendships as friend-list text and return the lines written."""
    out = output_path or new_work_dir(spark, "friend-list-export")
    run_friend_list_export(read_table(spark, folder, "friend_lists"), read_table(spark, folder, "friend_events"), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="amicus.plans.text_jobs", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("mutual-friends", help="all-pairs mutual-friends report")
    p.add_argument("input"); p.add_argument("output")
    p.add_argument("--strict", action="store_true", help="fail on non-numeric ids instead of quarantining")
    p = sub.add_parser("pair-mutual-friends", help="mutual friends of one pair")
    p.add_argument("input"); p.add_argument("output"); p.add_argument("a", type=int); p.add_argument("b", type=int)
    p = sub.add_parser("pair-friend-profiles", help="profiles of one pair's mutual friends")
    p.add_argument("friends"); p.add_argument("profiles"); p.add_argument("output")
    p.add_argument("a", type=int); p.add_argument("b", type=int)
    p = sub.add_parser("friend-age-ranking", help="score by oldest friend, stage, rank top k")
    p.add_argument("friends"); p.add_argument("profiles"); p.add_argument("output")
    p.add_argument("--as-of", default=None); p.add_argument("--k", type=int, default=10)
    p.add_argument("--stage2-only", action="store_true")
    p = sub.add_parser("read-friend-lists", help="parse a friend-list upload")
    p.add_argument("input"); p.add_argument("output")
    p = sub.add_parser("read-profiles", help="import a profile upload of one or more files or folders")
    p.add_argument("input", nargs="+"); p.add_argument("output")
    for job, help_text in [("upsert-friend-lists", "merge an upload into stored friend lists"),
                           ("upsert-profiles", "merge an upload into stored profiles"),
                           ("apply-profile-updates", "apply a change feed to stored profiles")]:
        p = sub.add_parser(job, help=help_text)
        p.add_argument("stored"); p.add_argument("upload"); p.add_argument("output")
    p = sub.add_parser("profile-history", help="versioned history of a profile change feed")
    p.add_argument("updates"); p.add_argument("output")
    p = sub.add_parser("export-friend-lists", help="write the current friendships as friend-list text")
    p.add_argument("lists"); p.add_argument("events"); p.add_argument("output")
    args = parser.parse_args(argv)
    from amicus.session import get_session
    spark = get_session(f"amicus-{args.job}")
    if args.job == "mutual-friends":
        counts = run_mutual_friends_report(spark, args.input, args.output, args.strict)
    elif args.job == "pair-mutual-friends":
        counts = run_pair_mutual_friends_report(spark, args.input, args.output, args.a, args.b)
    elif args.job == "pair-friend-profiles":
        counts = run_pair_friend_profiles_report(spark, args.friends, args.profiles, args.output, args.a, args.b)
    elif args.job == "read-friend-lists":
        counts = run_read_friend_list_lines(spark, args.input, args.output)
    elif args.job == "read-profiles":
        counts = run_read_profile_lines(spark, args.input, args.output)
    elif args.job == "upsert-friend-lists":
        counts = run_upsert_friend_lists(spark, args.stored, args.upload, args.output)
    elif args.job == "upsert-profiles":
        counts = run_upsert_profiles(spark, args.stored, args.upload, args.output)
    elif args.job == "apply-profile-updates":
        run_apply_profile_updates(spark, args.stored, args.upload, args.output)
        counts = {}
    elif args.job == "profile-history":
        run_profile_history(spark, args.updates, args.output)
        counts = {}
    elif args.job == "export-friend-lists":
        run_friend_list_export(spark.read.parquet(args.lists), spark.read.parquet(args.events), args.output)
        counts = {}
    elif args.stage2_only:
        run_friend_age_ranking_stage2(spark, args.profiles, args.output, args.k)
        counts = {}
    else:
        counts = run_friend_age_ranking_report(spark, args.friends, args.profiles, args.output, args.as_of, args.k)
    print(json.dumps(counts))


if __name__ == "__main__":
    main()
