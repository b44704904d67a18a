"""Files that tasks write and read themselves, on whatever file system the shared folder is on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amicus.session import new_work_dir


def arrow_path(uri: str):
    """The Arrow file system and the path in it that a folder's or file's URI names."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def staged(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame once to the shared folder and read it back.

    Later jobs then start from files that outlive executors, and Spark knows the table's size.
    """
    path = new_work_dir(df.sparkSession, purpose)
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as a column of ``df`` begins with it."""
    while any(c.lower().startswith(name) for c in df.columns):
        name = f"_{name}"
    return name
