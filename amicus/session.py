"""Spark session defaults and shared storage locations.

Jobs that cut lineage, stage intermediate tables or keep streaming progress write under the
cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``. A folder is only set
here when the session has none, as in local tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

ADAPTIVE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "amicus", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution and skew handling switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**ADAPTIVE_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and staged tables.

    ``spark.checkpoint.dir`` wins; ``fallback`` is used (and registered) only when the
    session names no folder. Without either, the call fails rather than guessing a local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not fallback:
            raise RuntimeError("spark.checkpoint.dir is not set; pass a shared folder")
        root = fallback
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/amicus-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint under the checkpoint root.

    Used for intermediates that a plan reads several times (such as the distinct listings):
    Spark does not always reuse such subplans, and recomputing one means another full scan
    and shuffle. The checkpoint also survives the loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, purpose: str = "round", **options) -> DataFrame:
    """Write ``df`` to a folder of its own under the checkpoint root and read it back.

    For iterations: Spark takes a checkpoint to be as large as the plan behind it might have been, which
    multiplies with every round until planning itself runs out of memory. Of files it knows the size,
    and small ones are broadcast. ``options`` are the Parquet writer's.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
