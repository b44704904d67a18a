"""Streaming upsert of the profile change feed.

Each micro-batch's decisive edit per member is merged into the stored table (deletes kept as
tombstones) by the latest-edit rule. Because the rule is a maximum over ``(updated_at,
update_id)``, a late older edit never overwrites a newer one, a redelivered edit changes
nothing, and the merged table equals applying the whole feed at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus.operators.profiles import current_profiles, decisive_edits, profile_history
from amicus.sources.tables import PROFILE_FIELDS
from amicus.streaming.ledger import Ledger, Versions, run_stream


STATE_COLUMNS = ["user_id", "op"] + PROFILE_FIELDS + ["updated_at", "update_id"]


def _as_state(base: DataFrame) -> DataFrame:
    """Base profiles as state rows: no edit yet, so they lose to any edit of the member."""
    return base.select("user_id", F.lit(None).cast("string").alias("op"), *PROFILE_FIELDS,
                       F.lit(None).cast("timestamp").alias("updated_at"), F.lit(None).cast("long").alias("update_id"))


def merge_into(state: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge decisive edits into the state table: per member the latest edit wins, and a
    member's base row only survives without edits. Deletes stay as tombstones so that an
    older edit arriving later cannot bring the member back."""
    rows = state.select(*STATE_COLUMNS).unionByName(edits.select(*STATE_COLUMNS))
    order = F.struct(F.col("updated_at").isNotNull().alias("edited"),
                     F.coalesce("updated_at", F.lit(0).cast("timestamp")).alias("at"),
                     F.coalesce("update_id", F.lit(0).cast("long")).alias("id"))
    best = rows.groupBy("user_id").agg(F.max_by(F.struct(*STATE_COLUMNS[1:]), order).alias("s"))
    return best.select("user_id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def profile_table(state: DataFrame) -> DataFrame:
    """The readable profile table of a state version: tombstones removed."""
    return (state.where(F.coalesce(F.col("op"), F.lit("upsert")) != "delete")
            .select("user_id", *PROFILE_FIELDS, "updated_at"))


def upsert_profile_stream(spark: SparkSession, profiles: DataFrame, updates_stream: DataFrame,
                          work_dir: str) -> DataFrame:
    """Merge every micro-batch of the feed into the stored profile table; return the table.

    The table is kept as one version per batch under ``work_dir/table``: a batch reads the
    newest committed version before it, merges its decisive edits and writes its own version,
    so a replayed batch rewrites the same version and a restart continues from the last one.
    """
    table = Versions(spark, f"{work_dir}/table")
    if not table.committed():
        table.write(_as_state(current_profiles(profiles).select("user_id", *PROFILE_FIELDS)), -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = table.latest_before(batch_id)
        table.write(merge_into(table.read(previous), decisive_edits(batch)), batch_id)

    run_stream(updates_stream, handle, f"{work_dir}/checkpoint")
    return profile_table(table.read(table.committed()[-1]))


def compact(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    """Write the merged profile table as a new standalone table and read it back."""
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def profile_history_stream(spark: SparkSession, updates_stream: DataFrame, work_dir: str) -> DataFrame:
    """Maintain the versioned profile history as edits stream in.

    Each batch rebuilds the history of only the members it edits, from all of their recorded
    edits, which closes their previously open version (or slots a late edit into place); the
    rest of the table is carried over. One table version is kept per batch, so a replayed batch
    rewrites its own version and a restart resumes from the last committed one.
    """
    edits = Ledger(spark, f"{work_dir}/edits", updates_stream.schema)
    history = Versions(spark, f"{work_dir}/history")

    def handle(batch: DataFrame, batch_id: int) -> None:
        edits.write(batch, batch_id)
        touched = batch.select("user_id").distinct()
        rebuilt = profile_history(edits.read(before=batch_id + 1).join(touched, "user_id", "left_semi"))
        previous = history.latest_before(batch_id)
        if previous is None:
            table = rebuilt
        else:
            table = history.read(previous).join(touched, "user_id", "left_anti").unionByName(rebuilt)
        history.write(table.select(*rebuilt.columns), batch_id)

    run_stream(updates_stream, handle, f"{work_dir}/checkpoint")
    versions = history.committed()
    if not versions:
        return None
    return history.read(versions[-1])
