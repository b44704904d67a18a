"""Member profiles: the current row per member, birth dates and ages, data-quality checks,
and applying the profile change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.functions.columns import age_years, birth_date, event_kind
from amicus.operators.ranking import next_in_group
from amicus.sources.tables import PROFILE_FIELDS

UPSERT, DELETE = "upsert", "delete"


def current_profiles(profiles: DataFrame) -> DataFrame:
    """One row per member: the row with the highest ``line_no``, verbatim.

    ``max_by`` is partially aggregated map-side, so a member's rows are reduced before the shuffle.
    """
    cols = [c for c in profiles.columns if c != "user_id"]
    latest = profiles.groupBy("user_id").agg(F.max_by(F.struct(*cols), F.col("line_no")).alias("p"))
    return latest.select("user_id", *[F.col(f"p.{c}").alias(c) for c in cols])


def member_ages(profiles: DataFrame, as_of=None) -> DataFrame:
    """``(user_id, birth_date, age)`` per member with a profile; age 0 when the date is unreadable."""
    cur = current_profiles(profiles.select("user_id", "dob", "line_no"))
    born = birth_date("dob")
    return cur.select("user_id", born.alias("birth_date"),
                      F.coalesce(age_years(born, as_of), F.lit(0)).cast("bigint").alias("age"))


def invalid_birth_dates(profiles: DataFrame) -> DataFrame:
    """Members whose current birth date cannot be read, with the text as stored."""
    cur = current_profiles(profiles.select("user_id", "dob", "line_no"))
    return cur.where(birth_date("dob").isNull()).select("user_id", "dob")


def duplicate_profile_ids(profiles: DataFrame) -> DataFrame:
    """Members with several export lines and how many of the nine fields disagree between them."""
    def disagrees(c: str):
        # Distinct values, counting null as one more value of its own.
        distinct = F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))
        return (distinct > 1).cast("int")
    conflicting = sum((disagrees(c) for c in PROFILE_FIELDS[1:]), disagrees(PROFILE_FIELDS[0]))
    return (profiles.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("lines"), conflicting.cast("bigint").alias("conflicting_fields"))
            .where(F.col("lines") > 1))


def profile_quality_report(profiles: DataFrame) -> DataFrame:
    """Per field: current profiles, nulls, blanks, space-padded values and unreadable dates.

    One aggregation pass computes all counters; ``stack`` turns them into one row per field.
    """
    cur = current_profiles(profiles)
    aggs = [F.count(F.lit(1)).alias("profiles")]
    for c in PROFILE_FIELDS:
        v, t = F.col(c), F.trim(F.col(c))
        aggs += [F.count_if(v.isNull()).alias(f"{c}__nulls"),
                 F.count_if(v.isNotNull() & (t == "")).alias(f"{c}__blanks"),
                 F.count_if(v.isNotNull() & (t != "") & (t != v)).alias(f"{c}__padded")]
    aggs.append(F.count_if(F.col("dob").isNotNull() & birth_date("dob").isNull()).alias("dob__unreadable"))
    counts = cur.agg(*aggs)
    parts = ", ".join(
        f"'{c}', profiles, {c}__nulls, {c}__blanks, {c}__padded, "
        + ("dob__unreadable" if c == "dob" else "CAST(0 AS BIGINT)")
        for c in PROFILE_FIELDS)
    return counts.selectExpr(
        f"stack({len(PROFILE_FIELDS)}, {parts}) AS (field, profiles, nulls, blanks, padded, unreadable)")


def first_edit_deliveries(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``: the delivery with the earliest ``received_at``."""
    rest = [c for c in updates.columns if c != "update_id"]
    first = updates.groupBy("update_id").agg(F.min_by(F.struct(*rest), F.col("received_at")).alias("d"))
    return first.select("update_id", *[F.col(f"d.{c}").alias(c) for c in rest])


def profile_edits(updates: DataFrame) -> DataFrame:
    """One row per edit (its earliest delivery) with a recognised op, normalised to
    ``upsert``/``delete``."""
    kind = event_kind("op")
    return first_edit_deliveries(updates).withColumn("op", kind).where(F.col("op").isin(UPSERT, DELETE))


def decisive_edits(updates: DataFrame) -> DataFrame:
    """Per member, the edit with the latest ``updated_at`` (ties: larger ``update_id``).

    The result does not depend on arrival order; partial aggregation reduces a busy member's
    edits map-side.
    """
    cols = ["op"] + PROFILE_FIELDS + ["updated_at", "update_id"]
    best = (profile_edits(updates).groupBy("user_id")
            .agg(F.max_by(F.struct(*cols), F.struct("updated_at", "update_id")).alias("e")))
    return best.select("user_id", *[F.col(f"e.{c}").alias(c) for c in cols])


def merge_edits(base: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply decisive edits to base profiles (``user_id`` plus the nine fields).

    Members without edits keep their base; a decisive delete removes the member; an upsert sets
    all nine fields, also for members the base does not have.
    """
    b = base.select("user_id", *[F.col(c).alias(f"_b_{c}") for c in PROFILE_FIELDS])
    e = edits.select("user_id", F.col("op").alias("_op"), F.col("updated_at"),
                     *[F.col(c).alias(f"_e_{c}") for c in PROFILE_FIELDS])
    merged = b.join(e, "user_id", "full_outer").where(F.coalesce(F.col("_op"), F.lit(UPSERT)) != DELETE)
    has_edit = F.col("_op").isNotNull()
    return merged.select(
        "user_id",
        *[F.when(has_edit, F.col(f"_e_{c}")).otherwise(F.col(f"_b_{c}")).alias(c) for c in PROFILE_FIELDS],
        "updated_at")


def apply_profile_updates(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Current profiles after the change feed: last edit per member wins, deletes remove."""
    base = current_profiles(profiles).select("user_id", *PROFILE_FIELDS)
    return merge_edits(base, decisive_edits(updates))


def profile_history(updates: DataFrame) -> DataFrame:
    """One version per upsert edit with ``[valid_from, valid_to)``; deletes close versions.

    Deliveries of an edit are merged first (the earliest counts); the next edit of the same
    member in ``(updated_at, update_id)`` order closes each version.
    """
    edits = profile_edits(updates)
    return (next_in_group(edits, "user_id", ["updated_at", "update_id"], "updated_at", "valid_to")
            .where(F.col("op") == UPSERT)
            .select("update_id", "user_id", *PROFILE_FIELDS,
                    F.col("updated_at").alias("valid_from"), "valid_to"))


def upsert_profiles(profiles: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Stored current profiles with uploaded ones replacing them; ``source`` tells which won."""
    stored = current_profiles(profiles).select("user_id", *PROFILE_FIELDS).withColumn("source", F.lit("stored"))
    fresh = uploaded.select("user_id", *PROFILE_FIELDS).withColumn("source", F.lit("upload"))
    kept = stored.join(fresh.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(fresh)


def upcoming_birthdays(profiles: DataFrame, first_day: str, days: int = 7) -> DataFrame:
    """``(user_id, first_name, last_name, birthday, turns)`` of members with a birthday in a period.

    The period is ``first_day`` and the ``days - 1`` days after it, at most a year. Who was born on 29
    February celebrates on 1 March in years without that day. The day of birth itself is no birthday.
    """
    if not 1 <= days <= 365:
        raise ValueError("days must lie between 1 and 365")
    start = F.lit(first_day).cast("date")
    born = current_profiles(profiles.select("user_id", "first_name", "last_name", "dob", "line_no")) \
        .select("user_id", "first_name", "last_name", birth_date("dob").alias("born")).where("born IS NOT NULL")
    years = F.array_distinct(F.array(F.year(start), F.year(F.date_add(start, days - 1))))
    day = F.coalesce(F.try_to_date(F.concat_ws("-", F.lpad(F.col("year").cast("string"), 4, "0"), F.date_format("born", "MM-dd")), "yyyy-MM-dd"),
                     F.make_date("year", F.lit(3), F.lit(1)))
    return (born.withColumn("year", F.explode(years)).withColumn("birthday", day)
            .where((F.col("birthday") >= start) & (F.col("birthday") < F.date_add(start, days)) & (F.col("year") > F.year("born")))
            .select("user_id", "first_name", "last_name", "birthday", (F.col("year") - F.year("born")).cast("bigint").alias("turns")))
