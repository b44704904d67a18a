"""The full history of every profile, kept up to date as edits stream in.

The history and the edits behind it lie in buckets by member. A batch reads and rewrites only the buckets of
the members it edits, and both change together, so a batch that is processed again after a stop finds
its edits recorded and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus.functions.columns import event_kind
from amicus.operators.profiles import DELETE, UPSERT, current_profiles, first_edit_deliveries
from amicus.operators.ranking import next_in_group
from amicus.session import materialize
from amicus.sources.table_set import BUCKET, TableSet, bucket_of
from amicus.sources.tables import PROFILE_FIELDS
from amicus.streaming.ledger import run_stream

EXPORT, FEED = "export", "feed"
BUCKETS = 64
_EDIT = ["update_id", "user_id", "op", *PROFILE_FIELDS, "updated_at", "received_at"]


def profile_versions(exported: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per version: the exported profile first, then each upsert; the next edit ends a version.

    ``exported`` has one row per member and ``edits`` one per edit. Edits count in the order of
    ``updated_at``, then ``update_id``; deletes only end the version before them.
    """
    first = exported.select(F.lit(EXPORT).alias("origin"), F.col("line_no").alias("source_id"), "user_id", *PROFILE_FIELDS,
                            F.lit(UPSERT).alias("op"), F.lit(None).cast("timestamp").alias("valid_from"))
    later = edits.select(F.lit(FEED).alias("origin"), F.col("update_id").alias("source_id"), "user_id", *PROFILE_FIELDS,
                         event_kind("op").alias("op"), F.col("updated_at").alias("valid_from")).where(F.col("op").isin(UPSERT, DELETE))
    steps = next_in_group(first.unionByName(later), "user_id", ["valid_from", "source_id"], "valid_from", "valid_to")
    return steps.where(F.col("op") == UPSERT).select("origin", "source_id", "user_id", *PROFILE_FIELDS, "valid_from", "valid_to")


def _numbers(df: DataFrame) -> list[int]:
    return [r[0] for r in df.select(BUCKET).distinct().collect()]


def apply_edits(tables: TableSet, batch: DataFrame, buckets: int = BUCKETS) -> None:
    """Add a batch of deliveries to the stored history.

    Of an edit's deliveries the earliest received counts, also when it comes in a later batch.
    """
    first = materialize(first_edit_deliveries(batch.select(*_EDIT)).withColumn("_by_id", bucket_of("update_id", buckets)))
    by_id = _numbers(first.select(F.col("_by_id").alias(BUCKET)))
    known = tables.read("deliveries", by_id)
    before = known.select("update_id", F.col("user_id").alias("_user_before"), F.col("received_at").alias("_before"))
    fresh = materialize(first.join(before, "update_id", "left").where(F.col("_before").isNull() | (F.col("received_at") < F.col("_before"))))
    if fresh.isEmpty():
        return
    members = fresh.select("user_id").unionByName(fresh.where("_user_before IS NOT NULL").select(F.col("_user_before").alias("user_id")))
    named = _numbers(members.select(bucket_of("user_id", buckets)))
    ids = fresh.select("update_id")
    edits = materialize(tables.read("edits", named).join(ids, "update_id", "left_anti").select(*_EDIT).unionByName(fresh.select(*_EDIT)))
    received = known.join(ids, "update_id", "left_anti").unionByName(fresh.select("update_id", "user_id", "received_at"))
    tables.commit({
        "deliveries": (received.select("*", bucket_of("update_id", buckets)), by_id),
        "edits": (edits.select("*", bucket_of("user_id", buckets)), named),
        "versions": (profile_versions(tables.read("exported", named), edits).select("*", bucket_of("user_id", buckets)), named)})


def maintain_profile_history(spark: SparkSession, profiles: DataFrame, updates_stream: DataFrame, work_dir: str,
                             buckets: int = BUCKETS) -> DataFrame:
    """Apply the edits that have arrived since the last run with this ``work_dir`` and return the history.

    The first run starts from the profile export.
    """
    path = f"{work_dir}/tables"
    tables = TableSet(spark, path)
    if tables.version == 0:
        exported = materialize(current_profiles(profiles).select("user_id", *PROFILE_FIELDS, "line_no"))
        none = spark.createDataFrame([], updates_stream.select(*_EDIT).schema)
        tables.commit({"exported": exported.select("*", bucket_of("user_id", buckets)), "edits": none,
                       "deliveries": none.select("update_id", "user_id", "received_at"),
                       "versions": profile_versions(exported, none).select("*", bucket_of("user_id", buckets))})

    run_stream(updates_stream, lambda batch, _: apply_edits(TableSet(spark, path), batch, buckets), f"{work_dir}/checkpoint")
    return TableSet(spark, path).read("versions")
