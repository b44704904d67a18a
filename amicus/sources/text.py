"""Parsers for the two text uploads: friend lists (``<user><TAB><id>,<id>,...``) and profiles
(ten comma-separated fields, no header, no quoting).

Both parsers are single projections over ``(line_no, line)`` rows, so they run map-side in one
pass and every line gets exactly one outcome: accepted, or rejected with a reason.
``field_count`` marks a line with the wrong number of fields (such lines are skipped),
``bad_id`` one whose member ids are not decimal numbers that fit a BIGINT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amicus.functions.columns import is_decimal_id, parse_id
from amicus.sources.tables import PROFILE_FIELDS

FIELD_COUNT = "field_count"
BAD_ID = "bad_id"


# Where a line of a text file stands; lines of a table have only their number.
PLACE = ["file", "position"]


def _natural_order(path: Column) -> Column:
    """Sorts paths with the numbers in them compared as numbers, so that file 10 comes after file 9."""
    def part(text: Column) -> Column:
        digits = F.regexp_replace(text, r"^0+(?=\d)", "")
        return F.when(text.rlike(r"^\d"), F.concat(F.lpad(F.length(digits).cast("string"), 4, "0"), digits)).otherwise(text)
    return F.transform(F.regexp_extract_all(path, F.lit(r"(\d+|\D+)")), part)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files, folders or both as ``(line_no, line, file, position)``.

    ``position`` is the line's place in its file, from 1 over all its lines, also when Spark reads the
    file in several splits: the lines of each split are counted first, and summed up before it.
    ``line_no`` orders all lines by file, then position. Numbers in file names compare as numbers.
    """
    # A split is read by one task, so its lines have consecutive ids.
    found = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    before = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    # One row per split from here on, which is little for the single task that orders the files.
    splits = (found.groupBy("file", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .select("file", "_split", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
              .withColumn("_file_no", F.dense_rank().over(Window.orderBy(_natural_order(F.col("file")), "file")).cast("long")))
    position = F.col("_id") + F.col("_shift")
    return found.join(splits, ["file", "_split"]).select(
        (F.shiftleft("_file_no", 42) + position).alias("line_no"), "line", "file", position.alias("position"))


def _place(lines: DataFrame) -> list[str]:
    return [c for c in PLACE if c in lines.columns]


def _fields(line: Column, sep: str) -> Column:
    # Split like Java's String.split: trailing empty fields are dropped, inner ones kept.
    return F.split(F.regexp_replace(line, f"{sep}+$", ""), sep, -1)


def parse_friend_list_lines(lines: DataFrame) -> DataFrame:
    """Parse every upload line into ``(line_no, line, user_id, friends, reason)``, and its place if it has one.

    ``friends`` is the line's id tokens as BIGINT (repeats kept); ``user_id`` and ``friends``
    are null and ``reason`` is set when the line is not accepted.
    """
    fields = _fields(F.col("line"), "\t")
    tokens = F.filter(F.transform(F.split(F.get(fields, 1), ","), lambda t: F.trim(t)),
                      lambda t: t != "")
    parsed = lines.select(
        "line_no", "line", *_place(lines),
        F.size(fields).alias("_n"), F.get(fields, 0).alias("_owner"), tokens.alias("_tokens"))
    ok_ids = is_decimal_id(F.col("_owner")) & F.forall("_tokens", lambda t: is_decimal_id(t))
    reason = (F.when(F.col("_n") != 2, F.lit(FIELD_COUNT))
              .when(~ok_ids, F.lit(BAD_ID)))
    return (parsed
            .withColumn("reason", reason)
            .select(
                "line_no", "line",
                F.when(F.col("reason").isNull(), parse_id("_owner")).alias("user_id"),
                F.when(F.col("reason").isNull(),
                       F.transform("_tokens", lambda t: parse_id(t))).alias("friends"),
                "reason", *_place(lines)))


def accepted_friend_lists(parsed: DataFrame) -> DataFrame:
    """One row per member with an accepted line: the distinct ids over those lines, ascending.

    ``collect_set`` de-duplicates map-side before the shuffle; a member whose lines list
    nobody (``<id><TAB>,``) keeps an empty list.
    """
    ids = (parsed.where(F.col("reason").isNull())
           .select("user_id", F.explode_outer("friends").alias("friend_id")))
    return ids.groupBy("user_id").agg(F.array_sort(F.collect_set("friend_id")).alias("friends"))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: lines that were not accepted, with the reason and their number or place in a file."""
    return parsed.where(F.col("reason").isNotNull()).select(*(_place(parsed) or ["line_no"]), "line", "reason")


def line_counts(parsed: DataFrame) -> DataFrame:
    """One row: lines read, accepted, skipped for their field count and rejected for bad ids."""
    return parsed.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason") == FIELD_COUNT).alias("skipped"),
        F.count_if(F.col("reason") == BAD_ID).alias("rejected"))


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Parse profile lines into ``(line_no, line, user_id, <nine fields>, reason)``, and their place if they have one.

    Fields other than the id are kept verbatim; a ten-field line with one trailing comma is
    kept because trailing empty fields are dropped before counting.
    """
    fields = _fields(F.col("line"), ",")
    parsed = lines.select("line_no", "line", *_place(lines), fields.alias("_f"))
    reason = (F.when(F.size("_f") != 10, F.lit(FIELD_COUNT))
              .when(~is_decimal_id(F.get(F.col("_f"), 0)), F.lit(BAD_ID)))
    parsed = parsed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return parsed.select(
        "line_no", "line",
        F.when(ok, parse_id(F.get(F.col("_f"), 0))).alias("user_id"),
        *[F.when(ok, F.get(F.col("_f"), i + 1)).alias(name) for i, name in enumerate(PROFILE_FIELDS)],
        "reason", *_place(lines))


def accepted_profiles(parsed: DataFrame) -> DataFrame:
    """One profile per id from the kept lines, and its line's place if it has one; the highest ``line_no`` wins."""
    cols = PROFILE_FIELDS + ["line_no"] + _place(parsed)
    latest = (parsed.where(F.col("reason").isNull())
              .groupBy("user_id")
              .agg(F.max_by(F.struct(*cols), F.col("line_no")).alias("p")))
    return latest.select("user_id", *[F.col(f"p.{c}").alias(c) for c in cols])


class RejectedLinesError(ValueError):
    """Raised in strict mode when an upload holds lines with ids that are not numbers."""


def require_numeric_ids(parsed: DataFrame) -> DataFrame:
    """Strict mode: fail when any line was rejected for a bad id (lines with the wrong field
    count are still skipped). One count over the parsed lines is the only action."""
    bad = parsed.where(F.col("reason") == BAD_ID).count()
    if bad:
        raise RejectedLinesError(f"{bad} upload lines hold ids that are not decimal BIGINT values")
    return parsed
