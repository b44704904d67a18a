"""A batch-partitioned Parquet table and the loop that feeds it from a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

BATCH = "batch_id"


class Ledger:
    """Rows written per micro-batch. Writing batch ``b`` again replaces its rows only."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _has_rows(self) -> bool:
        """Whether any batch left rows; an empty or interrupted first write leaves a folder without them."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{BATCH}=*")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return found is not None and len(found) > 0

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.select(*self.schema.names).withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.path))

    def read(self, before: int | None = None) -> DataFrame:
        """All rows written so far, or those of batches before ``before``; empty without any."""
        if not self._has_rows():
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(StructType([*self.schema.fields]).add(BATCH, LongType())).parquet(self.path)
        if before is not None:
            df = df.where(F.col(BATCH) < int(before))
        return df.drop(BATCH)


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               timeout_seconds: float | None = None, processing_time: str | None = None):
    """Process everything available in ``stream`` batch by batch, then stop.

    Progress lives in ``checkpoint``; running again resumes after the last committed batch.
    With ``processing_time`` (such as ``"1 minute"``) the query instead keeps running as a
    service, starting a batch at that interval, and the running query is returned.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query


class Versions:
    """Whole-table versions ``<path>/v=<batch>``; a batch reads the newest version before it.

    A version is complete once its ``_SUCCESS`` marker exists, so a batch that died while
    writing is simply rewritten when the stream replays it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _fs(self):
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm_path, jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def committed(self) -> list[int]:
        root, fs = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            marker = self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if name.startswith("v=") and fs.exists(marker):
                found.append(int(name[2:]))
        return sorted(found)

    def latest_before(self, batch_id: int) -> int | None:
        earlier = [v for v in self.committed() if v < batch_id]
        return earlier[-1] if earlier else None

    def write(self, df: DataFrame, version: int) -> DataFrame:
        target = f"{self.path}/v={int(version)}"
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/v={int(version)}")
