"""Parquet tables of the social network, one file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROFILE_FIELDS = ["first_name", "last_name", "address", "city", "state", "zipcode", "country",
                  "username", "dob"]

SCHEMAS = {
    "friend_lists": T.StructType([
        T.StructField("user_id", T.LongType(), False),
        T.StructField("friends", T.ArrayType(T.LongType())),
    ]),
    "user_profiles": T.StructType(
        [T.StructField("user_id", T.LongType(), False)]
        + [T.StructField(f, T.StringType()) for f in PROFILE_FIELDS]
        + [T.StructField("line_no", T.LongType(), False)]),
    "friend_list_lines": T.StructType([
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]),
    "profile_lines": T.StructType([
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]),
    "profile_updates": T.StructType(
        [T.StructField("update_id", T.LongType(), False),
         T.StructField("user_id", T.LongType(), False),
         T.StructField("op", T.StringType(), False)]
        + [T.StructField(f, T.StringType()) for f in PROFILE_FIELDS]
        + [T.StructField("updated_at", T.TimestampType(), False),
           T.StructField("received_at", T.TimestampType(), False)]),
    "friend_events": T.StructType([
        T.StructField("event_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("friend_id", T.LongType()),
        T.StructField("event_type", T.StringType(), False),
        T.StructField("channel", T.StringType()),
        T.StructField("event_time", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]),
    "pair_requests": T.StructType([
        T.StructField("request_id", T.LongType(), False),
        T.StructField("user_a", T.LongType(), False),
        T.StructField("user_b", T.LongType()),
        T.StructField("requested_at", T.TimestampType(), False),
    ]),
}

TABLES = tuple(SCHEMAS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan through Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream: new Parquet files landing in the folder become batches."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    # A table is either a folder of part files or a single file next to the other tables.
    try:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        is_dir = fs.getFileStatus(jvm_path).isDirectory()
    except Exception:
        is_dir = False
    if is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
