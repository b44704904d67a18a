"""Friend ages: the age of listed friends, per member maxima, rankings and age brackets.

Ages are computed once per profile, then joined to list entries by the friend's id. The join
key is the *friend* id, which is skewed (everyone lists the popular members); the profile
side has one row per member, so adaptive execution can split the hot partition, and switches
to a broadcast only when the measured age table is below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.functions.columns import norm_state
from amicus.operators.graph import both_directions, friend_edges, listed_ids
from amicus.operators.profiles import apply_profile_updates, current_profiles, member_ages
from amicus.operators.ranking import rank_top, rank_within


def _friend_age_table(profiles: DataFrame, as_of) -> DataFrame:
    return member_ages(profiles, as_of).select(
        F.col("user_id").alias("friend_id"), "birth_date", "age")


def max_friend_age(friend_lists: DataFrame, profiles: DataFrame, as_of=None) -> DataFrame:
    """``(user_id, max_friend_age)``: the oldest listed id's age; unknown ages count as 0.

    A maximum ignores repeats, so list entries are joined without de-duplicating them first.
    """
    ages = _friend_age_table(profiles, as_of)
    return (listed_ids(friend_lists).join(ages, "friend_id", "left")
            .groupBy("user_id")
            .agg(F.max(F.coalesce("age", F.lit(0))).cast("bigint").alias("max_friend_age")))


def oldest_friend(friend_lists: DataFrame, profiles: DataFrame, as_of=None) -> DataFrame:
    """The oldest listed id per member (ties: smallest id) and its age."""
    ages = _friend_age_table(profiles, as_of)
    scored = (listed_ids(friend_lists).join(ages, "friend_id", "left")
              .withColumn("age", F.coalesce("age", F.lit(0)).cast("bigint")))
    best = scored.groupBy("user_id").agg(
        F.max_by(F.struct("friend_id", "age"), F.struct("age", (-F.col("friend_id")).alias("neg"))).alias("b"))
    return best.select("user_id", F.col("b.friend_id").alias("oldest_friend_id"),
                       F.col("b.age").alias("max_friend_age"))


def friend_age_stats(friend_lists: DataFrame, profiles: DataFrame, as_of=None) -> DataFrame:
    """Per member: list size, ids with a readable birth date, and min/max/mean of their ages."""
    ages = _friend_age_table(profiles, as_of)
    dated_age = F.when(F.col("birth_date").isNotNull(), F.col("age"))
    return (friend_edges(friend_lists).join(ages, "friend_id", "left")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("listed"),
                 F.count(dated_age).alias("dated"),
                 F.min(dated_age).cast("bigint").alias("min_age"),
                 F.max(dated_age).cast("bigint").alias("max_age"),
                 F.avg(dated_age).cast("double").alias("avg_age")))


def attach_addresses(top: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each ranked member's own current address, city and state; members without a
    profile are dropped. Only the ranked members' profile rows are aggregated."""
    wanted = profiles.select("user_id", "address", "city", "state", "line_no") \
        .join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
    return (top.join(F.broadcast(current_profiles(wanted)), "user_id")
            .select("rank", "user_id", "address", "city", "state", "max_friend_age")
            .orderBy("rank"))


def top_users_by_friend_age(scores: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Rank scores by age descending then id, keep k, attach addresses.

    The broadcast sides hold at most k rows: the limit bounds them.
    """
    top = rank_top(scores, [F.desc("max_friend_age"), F.asc("user_id")], k)
    return attach_addresses(top, profiles)


def top_users_from_saved_scores(scores: DataFrame, profiles: DataFrame, updates: DataFrame,
                                k: int = 10) -> DataFrame:
    """Rank saved scores again, with each member's address after the profile edits.

    Edits never move a score or a rank; a member whose profile is gone leaves a gap.
    """
    top = rank_top(scores, [F.desc("max_friend_age"), F.asc("user_id")], k)
    now = apply_profile_updates(profiles, updates).select("user_id", "address", "city", "state")
    return (now.join(F.broadcast(top), "user_id")  # at most k rows
            .select("rank", "user_id", "address", "city", "state", "max_friend_age"))


def top_users_by_friend_age_text_order(scores: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """As ``top_users_by_friend_age`` but ordered by the text ``'<age> <id>'`` descending."""
    key = F.concat_ws(" ", F.col("max_friend_age").cast("string"), F.col("user_id").cast("string"))
    top = rank_top(scores.withColumn("_key", key), [F.desc("_key")], k)
    return attach_addresses(top, profiles)


def top_users_by_friend_age_per_state(scores: DataFrame, profiles: DataFrame, k: int = 3) -> DataFrame:
    """Within each state (trimmed, upper-cased), the k members with the oldest friend."""
    states = current_profiles(profiles.select("user_id", "state", "line_no")) \
        .select("user_id", norm_state("state").alias("state")).where(F.col("state").isNotNull())
    ranked = rank_within(scores.join(states, "user_id"), ["state"],
                         [F.desc("max_friend_age"), F.asc("user_id")], k)
    return ranked.select("state", "rank", "user_id", "max_friend_age")


def age_bracket_friendships(pairs: DataFrame, profiles: DataFrame, as_of=None) -> DataFrame:
    """Friendships counted by the (lower, higher) ten-year age brackets of their two members."""
    ages = member_ages(profiles, as_of).where(F.col("birth_date").isNotNull()) \
        .select("user_id", (F.floor(F.col("age") / 10) * 10).cast("bigint").alias("bracket"))
    ba = ages.select(F.col("user_id").alias("user_a"), F.col("bracket").alias("_ba"))
    bb = ages.select(F.col("user_id").alias("user_b"), F.col("bracket").alias("_bb"))
    return (pairs.join(ba, "user_a").join(bb, "user_b")
            .groupBy(F.least("_ba", "_bb").alias("bracket_low"), F.greatest("_ba", "_bb").alias("bracket_high"))
            .agg(F.count(F.lit(1)).alias("friendships")))


def state_friendship_matrix(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Friendships counted by the (smaller, larger) home states of their two members."""
    states = current_profiles(profiles.select("user_id", "state", "line_no")) \
        .select("user_id", norm_state("state").alias("state")).where(F.col("state").isNotNull())
    sa = states.select(F.col("user_id").alias("user_a"), F.col("state").alias("_sa"))
    sb = states.select(F.col("user_id").alias("user_b"), F.col("state").alias("_sb"))
    return (pairs.join(sa, "user_a").join(sb, "user_b")
            .groupBy(F.least("_sa", "_sb").alias("state_a"), F.greatest("_sa", "_sb").alias("state_b"))
            .agg(F.count(F.lit(1)).alias("friendships")))


def same_city_friend_share(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per member with a known home: friends, friends with a known home, and those in the
    same city and state."""
    cur = current_profiles(profiles.select("user_id", "city", "state", "line_no"))
    city, state = F.lower(F.trim("city")), F.lower(F.trim("state"))
    homes = cur.select("user_id", F.when((city != "") & (state != ""), F.struct(city.alias("c"), state.alias("s"))).alias("home"))
    mine = homes.where(F.col("home").isNotNull()).select("user_id", F.col("home").alias("_mine"))
    theirs = homes.select(F.col("user_id").alias("friend_id"), F.col("home").alias("_theirs"))
    rows = both_directions(pairs).join(mine, "user_id").join(theirs, "friend_id", "left")
    return (rows.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("friends"),
                 F.count("_theirs").alias("located"),
                 F.count_if(F.col("_theirs") == F.col("_mine")).alias("same_city"))
            .withColumn("share", F.when(F.col("located") > 0, F.col("same_city") / F.col("located")).cast("double")))
