"""Queries over profiles and friend ages: current profiles, birth dates, data quality, the
change feed, and the oldest-friend rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amicus.operators import ages, graph, profiles
from amicus.plans.common import REPORT_AS_OF
from amicus.plans.graph_queries import EDGES_CTE, PAIRS_CTE
from amicus.session import new_work_dir
from amicus.sources.sinks import publish
from amicus.sources.tables import PROFILE_FIELDS, read_table, read_table_stream
from amicus.streaming.profile_history import maintain_profile_history

# --- reference SQL building blocks (DuckDB) -------------------------------------------------
CURRENT_CTE = """
cur AS (SELECT * FROM user_profiles QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1)"""
# Readable birth date and age in 365-day years as of the report date.
AGES_CTE = f"""
born AS (
  SELECT user_id, dob,
         CASE WHEN regexp_full_match(trim(dob), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN try_strptime(trim(dob), '%m/%d/%Y')::DATE END AS birth_date
  FROM cur
),
aged AS (
  SELECT user_id, birth_date,
         coalesce(trunc(date_diff('day', birth_date, DATE '{REPORT_AS_OF}') / 365), 0)::BIGINT AS age
  FROM born
)"""
LISTED_CTE = """
listed AS (
  SELECT user_id, fid AS friend_id
  FROM (SELECT user_id, unnest(friends) AS fid FROM friend_lists) t WHERE fid IS NOT NULL
)"""
SCORES_CTE = f"""
{CURRENT_CTE}, {AGES_CTE}, {LISTED_CTE},
scores AS (
  SELECT l.user_id, max(coalesce(a.age, 0))::BIGINT AS max_friend_age
  FROM listed l LEFT JOIN aged a ON a.user_id = l.friend_id
  GROUP BY l.user_id
)"""

LATEST_PROFILES_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur"

USER_AGES_SQL = f"WITH {CURRENT_CTE}, {AGES_CTE} SELECT user_id, birth_date, age FROM aged"

INVALID_BIRTH_DATES_SQL = f"WITH {CURRENT_CTE}, {AGES_CTE} SELECT user_id, dob FROM born WHERE birth_date IS NULL"

DUPLICATE_PROFILE_IDS_SQL = """
SELECT user_id, count(*)::BIGINT AS lines,
  ((count(DISTINCT first_name) + max((first_name IS NULL)::INT) > 1)::INT
 + (count(DISTINCT last_name) + max((last_name IS NULL)::INT) > 1)::INT
 + (count(DISTINCT address) + max((address IS NULL)::INT) > 1)::INT
 + (count(DISTINCT city) + max((city IS NULL)::INT) > 1)::INT
 + (count(DISTINCT state) + max((state IS NULL)::INT) > 1)::INT
 + (count(DISTINCT zipcode) + max((zipcode IS NULL)::INT) > 1)::INT
 + (count(DISTINCT country) + max((country IS NULL)::INT) > 1)::INT
 + (count(DISTINCT username) + max((username IS NULL)::INT) > 1)::INT
 + (count(DISTINCT dob) + max((dob IS NULL)::INT) > 1)::INT)::BIGINT AS conflicting_fields
FROM user_profiles GROUP BY user_id HAVING count(*) > 1
"""

MAX_FRIEND_AGE_SQL = f"WITH {SCORES_CTE} SELECT user_id, max_friend_age FROM scores"

OLDEST_FRIEND_SQL = f"""
WITH {CURRENT_CTE}, {AGES_CTE}, {LISTED_CTE},
scored AS (
  SELECT DISTINCT l.user_id, l.friend_id, coalesce(a.age, 0)::BIGINT AS age
  FROM listed l LEFT JOIN aged a ON a.user_id = l.friend_id
)
SELECT user_id, friend_id AS oldest_friend_id, age AS max_friend_age
FROM scored QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY age DESC, friend_id) = 1
"""

FRIEND_AGE_STATS_SQL = f"""
WITH {CURRENT_CTE}, {AGES_CTE}, {EDGES_CTE}
SELECT e.user_id, count(*)::BIGINT AS listed, count(a.birth_date)::BIGINT AS dated,
       min(CASE WHEN a.birth_date IS NOT NULL THEN a.age END)::BIGINT AS min_age,
       max(CASE WHEN a.birth_date IS NOT NULL THEN a.age END)::BIGINT AS max_age,
       avg(CASE WHEN a.birth_date IS NOT NULL THEN a.age END)::DOUBLE AS avg_age
FROM edges e LEFT JOIN aged a ON a.user_id = e.friend_id
GROUP BY e.user_id
"""

TOP_USERS_BY_FRIEND_AGE_SQL = f"""
WITH {SCORES_CTE},
ranked AS (
  SELECT row_number() OVER (ORDER BY max_friend_age DESC, user_id)::BIGINT AS rank, user_id, max_friend_age
  FROM scores ORDER BY rank LIMIT 10
)
SELECT r.rank, r.user_id, c.address, c.city, c.state, r.max_friend_age
FROM ranked r JOIN cur c USING (user_id)
"""

TOP_USERS_BY_FRIEND_AGE_TEXT_ORDER_SQL = f"""
WITH {SCORES_CTE},
ranked AS (
  SELECT row_number() OVER (ORDER BY (max_friend_age::VARCHAR || ' ' || user_id::VARCHAR) DESC)::BIGINT AS rank,
         user_id, max_friend_age
  FROM scores ORDER BY rank LIMIT 10
)
SELECT r.rank, r.user_id, c.address, c.city, c.state, r.max_friend_age
FROM ranked r JOIN cur c USING (user_id)
"""

TOP_USERS_BY_FRIEND_AGE_PER_STATE_SQL = f"""
WITH {SCORES_CTE},
st AS (SELECT user_id, nullif(upper(trim(state)), '') AS state FROM cur)
SELECT st.state, row_number() OVER (PARTITION BY st.state ORDER BY s.max_friend_age DESC, s.user_id)::BIGINT AS rank,
       s.user_id, s.max_friend_age
FROM scores s JOIN st USING (user_id)
WHERE st.state IS NOT NULL
QUALIFY rank <= 3
"""

AGE_BRACKET_FRIENDSHIPS_SQL = f"""
WITH {CURRENT_CTE}, {AGES_CTE}, {EDGES_CTE}, {PAIRS_CTE},
br AS (SELECT user_id, (10 * floor(age / 10))::BIGINT AS bracket FROM aged WHERE birth_date IS NOT NULL)
SELECT least(x.bracket, y.bracket) AS bracket_low, greatest(x.bracket, y.bracket) AS bracket_high,
       count(*)::BIGINT AS friendships
FROM pairs p JOIN br x ON x.user_id = p.user_a JOIN br y ON y.user_id = p.user_b
GROUP BY 1, 2
"""

STATE_FRIENDSHIP_MATRIX_SQL = f"""
WITH {CURRENT_CTE}, {EDGES_CTE}, {PAIRS_CTE},
st AS (SELECT user_id, nullif(upper(trim(state)), '') AS state FROM cur)
SELECT least(x.state, y.state) AS state_a, greatest(x.state, y.state) AS state_b, count(*)::BIGINT AS friendships
FROM pairs p JOIN st x ON x.user_id = p.user_a JOIN st y ON y.user_id = p.user_b
WHERE x.state IS NOT NULL AND y.state IS NOT NULL
GROUP BY 1, 2
"""

SAME_CITY_FRIEND_SHARE_SQL = f"""
WITH {CURRENT_CTE}, {EDGES_CTE}, {PAIRS_CTE},
home AS (
  SELECT user_id, lower(trim(city)) AS c, lower(trim(state)) AS s FROM cur
  WHERE coalesce(trim(city), '') <> '' AND coalesce(trim(state), '') <> ''
),
dir AS (SELECT user_a AS u, user_b AS v FROM pairs UNION ALL SELECT user_b, user_a FROM pairs)
SELECT d.u AS user_id, count(*)::BIGINT AS friends, count(h2.user_id)::BIGINT AS located,
       count(CASE WHEN h2.c = h1.c AND h2.s = h1.s THEN 1 END)::BIGINT AS same_city,
       CASE WHEN count(h2.user_id) > 0
            THEN count(CASE WHEN h2.c = h1.c AND h2.s = h1.s THEN 1 END) / count(h2.user_id) END::DOUBLE AS share
FROM dir d JOIN home h1 ON h1.user_id = d.u LEFT JOIN home h2 ON h2.user_id = d.v
GROUP BY d.u
"""

_UNREADABLE_DOB = ("v IS NOT NULL AND NOT coalesce(regexp_full_match(trim(v), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
                   "AND try_strptime(trim(v), '%m/%d/%Y') IS NOT NULL, false)")
PROFILE_QUALITY_REPORT_SQL = f"""
WITH {CURRENT_CTE},
long AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS field, {c} AS v FROM cur" for c in PROFILE_FIELDS) + f"""
)
SELECT field, (SELECT count(*) FROM cur)::BIGINT AS profiles,
       count(*) FILTER (WHERE v IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE v IS NOT NULL AND trim(v) = '')::BIGINT AS blanks,
       count(*) FILTER (WHERE v IS NOT NULL AND trim(v) <> '' AND trim(v) <> v)::BIGINT AS padded,
       count(*) FILTER (WHERE field = 'dob' AND {_UNREADABLE_DOB})::BIGINT AS unreadable
FROM long GROUP BY field
"""

APPLY_PROFILE_UPDATES_SQL = f"""
WITH {CURRENT_CTE},
edits AS (
  SELECT *, lower(trim(op)) AS kind FROM profile_updates
  QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1
),
decisive AS (
  SELECT * FROM edits WHERE kind IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT c.user_id, c.first_name, c.last_name, c.address, c.city, c.state, c.zipcode, c.country, c.username, c.dob,
       NULL::TIMESTAMP AS updated_at
FROM cur c WHERE c.user_id NOT IN (SELECT user_id FROM decisive)
UNION ALL
SELECT user_id, first_name, last_name, address, city, state, zipcode, country, username, dob,
       updated_at AT TIME ZONE 'UTC' AS updated_at
FROM decisive WHERE kind = 'upsert'
"""

PROFILE_HISTORY_SQL = """
WITH firsts AS (
  SELECT *, lower(trim(op)) AS kind FROM profile_updates
  QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1
),
edits AS (SELECT * FROM firsts WHERE kind IN ('upsert', 'delete')),
versions AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at, update_id) AS valid_to FROM edits
)
SELECT update_id, user_id, first_name, last_name, address, city, state, zipcode, country, username, dob,
       updated_at AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to
FROM versions WHERE kind = 'upsert'
"""


TOP_USERS_FROM_SAVED_SCORES_SQL = f"""
WITH {SCORES_CTE},
ranked AS (
  SELECT row_number() OVER (ORDER BY max_friend_age DESC, user_id)::BIGINT AS rank, user_id, max_friend_age
  FROM scores ORDER BY rank LIMIT 10
)
SELECT r.rank, r.user_id, p.address, p.city, p.state, r.max_friend_age
FROM ranked r JOIN ({APPLY_PROFILE_UPDATES_SQL}) p USING (user_id)
"""


MAINTAINED_PROFILE_HISTORY_SQL = f"""
WITH {CURRENT_CTE},
firsts AS (
  SELECT *, lower(trim(op)) AS kind FROM profile_updates
  QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1
),
steps AS (
  SELECT 'export' AS origin, line_no AS source_id, 'upsert' AS kind, user_id, {", ".join(PROFILE_FIELDS)}, NULL::TIMESTAMPTZ AS since
  FROM cur
  UNION ALL
  SELECT 'feed', update_id, kind, user_id, {", ".join(PROFILE_FIELDS)}, updated_at FROM firsts WHERE kind IN ('upsert', 'delete')
),
closed AS (SELECT *, lead(since) OVER (PARTITION BY user_id ORDER BY since NULLS FIRST, source_id) AS until FROM steps)
SELECT origin, source_id, user_id, {", ".join(PROFILE_FIELDS)},
       since AT TIME ZONE 'UTC' AS valid_from, until AT TIME ZONE 'UTC' AS valid_to
FROM closed WHERE kind = 'upsert'
"""


BIRTHDAYS_FROM = "2026-12-28"
UPCOMING_FRIEND_BIRTHDAYS_SQL = f"""
WITH {CURRENT_CTE}, {EDGES_CTE}, {PAIRS_CTE},
born AS (SELECT *, CASE WHEN regexp_full_match(trim(dob), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                        THEN try_strptime(trim(dob), '%m/%d/%Y')::DATE END AS b FROM cur),
days AS (SELECT unnest(generate_series(DATE '{BIRTHDAYS_FROM}', DATE '{BIRTHDAYS_FROM}' + 6, INTERVAL 1 DAY))::DATE AS day),
due AS (
  SELECT b.*, day FROM born b JOIN days ON year(day) > year(b)
   AND ((month(b) = month(day) AND day(b) = day(day))
        OR (month(b) = 2 AND day(b) = 29 AND month(day) = 3 AND day(day) = 1 AND month(day - 1) = 2 AND day(day - 1) = 28))
),
sides AS (SELECT user_a AS u, user_b AS v FROM pairs UNION ALL SELECT user_b, user_a FROM pairs)
SELECT u AS user_id, v AS friend_id, first_name, last_name, day AS birthday, (year(day) - year(b))::BIGINT AS turns
FROM sides JOIN due ON due.user_id = v
"""


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_profiles")


def _lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "friend_lists")


def latest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The current profile of every member."""
    return profiles.current_profiles(_profiles(spark, folder))


def user_ages(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Birth date and age of every member with a profile."""
    return profiles.member_ages(_profiles(spark, folder), as_of)


def invalid_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose current birth date cannot be read."""
    return profiles.invalid_birth_dates(_profiles(spark, folder))


def duplicate_profile_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Members with several export lines and how much they disagree."""
    return profiles.duplicate_profile_ids(_profiles(spark, folder))


def profile_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null, blank, padded and unreadable counts per profile field."""
    return profiles.profile_quality_report(_profiles(spark, folder))


def apply_profile_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles after applying the change feed."""
    return profiles.apply_profile_updates(_profiles(spark, folder), read_table(spark, folder, "profile_updates"))


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned profile history from the change feed."""
    return profiles.profile_history(read_table(spark, folder, "profile_updates"))


def max_friend_age(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Age of each member's oldest listed friend."""
    return ages.max_friend_age(_lists(spark, folder), _profiles(spark, folder), as_of)


def oldest_friend(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Which listed friend is oldest, per member."""
    return ages.oldest_friend(_lists(spark, folder), _profiles(spark, folder), as_of)


def friend_age_stats(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Youngest, oldest and mean age of listed friends with a known birth date."""
    return ages.friend_age_stats(_lists(spark, folder), _profiles(spark, folder), as_of)


def _saved_scores(spark: SparkSession, folder: str, as_of: str, scores_path: str | None) -> DataFrame:
    """The scores saved at a location; where there are none yet, they are computed and saved first."""
    path = scores_path or new_work_dir(spark, "friend-age-scores")
    scores = ages.max_friend_age(_lists(spark, folder), _profiles(spark, folder), as_of)
    publish(spark, path, scores.write.parquet, keep=True)
    return spark.read.parquet(path)


def top_users_by_friend_age(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF, k: int = 10,
                            scores_path: str | None = None) -> DataFrame:
    """Top k members by oldest friend's age, with addresses.

    The scores are saved at ``scores_path`` before ranking. Called again after a stop with the same
    location, the query ranks what is saved there and computes no scores; use another location for
    other inputs or another date.
    """
    return ages.top_users_by_friend_age(_saved_scores(spark, folder, as_of, scores_path), _profiles(spark, folder), k)


def top_users_from_saved_scores(spark: SparkSession, folder: str, scores_path: str | None = None,
                                as_of: str = REPORT_AS_OF, k: int = 10) -> DataFrame:
    """Top k members by the scores saved at ``scores_path``, with addresses after all profile edits.

    Friend lists and birth dates are read only if nothing is saved there yet, to save scores first.
    """
    return ages.top_users_from_saved_scores(_saved_scores(spark, folder, as_of, scores_path), _profiles(spark, folder),
                                            read_table(spark, folder, "profile_updates"), k)


def top_users_by_friend_age_text_order(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                                       k: int = 10) -> DataFrame:
    """Top k members by the text key ``'<age> <id>'`` descending, with addresses."""
    scores = ages.max_friend_age(_lists(spark, folder), _profiles(spark, folder), as_of)
    return ages.top_users_by_friend_age_text_order(scores, _profiles(spark, folder), k)


def top_users_by_friend_age_per_state(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                                      k: int = 3) -> DataFrame:
    """Top k members by oldest friend's age within each state."""
    scores = ages.max_friend_age(_lists(spark, folder), _profiles(spark, folder), as_of)
    return ages.top_users_by_friend_age_per_state(scores, _profiles(spark, folder), k)


def age_bracket_friendships(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Friendships per pair of ten-year age brackets."""
    return ages.age_bracket_friendships(graph.friend_pairs(_lists(spark, folder)), _profiles(spark, folder), as_of)


def state_friendship_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Friendships per pair of home states."""
    return ages.state_friendship_matrix(graph.friend_pairs(_lists(spark, folder)), _profiles(spark, folder))


def same_city_friend_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each member's located friends living in the same city."""
    return ages.same_city_friend_share(graph.friend_pairs(_lists(spark, folder)), _profiles(spark, folder))


def maintained_profile_history(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Every version of every profile since the export, kept up to date from the edit stream.

    Give an earlier run's ``work_dir`` to apply only the edits that have arrived since.
    """
    return maintain_profile_history(spark, _profiles(spark, folder), read_table_stream(spark, folder, "profile_updates"),
                                    work_dir or new_work_dir(spark, "profile-history"))


def upcoming_friend_birthdays(spark: SparkSession, folder: str, first_day: str = BIRTHDAYS_FROM, days: int = 7) -> DataFrame:
    """For each member, the friends whose birthday falls in the coming days."""
    due = profiles.upcoming_birthdays(_profiles(spark, folder), first_day, days).withColumnRenamed("user_id", "friend_id")
    friends = graph.both_directions(graph.friend_pairs(_lists(spark, folder)))
    return friends.join(due, "friend_id").select("user_id", "friend_id", "first_name", "last_name", "birthday", "turns")
