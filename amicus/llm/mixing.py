"""Mixing sources to target weights by Poisson replication.

A source's rate is the number of times its documents should appear on average. Each document's
count is the Poisson quantile of a uniform number hashed from the seed and the document, so a
rerun gives the same mixture and no source has to be counted off or sorted. Copies then get a
random place in the whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.llm.storage import free_name, staged


def poisson_cdf(rate: float) -> np.ndarray:
    """P(count <= 0), P(count <= 1), .. as far as double precision tells them from 1."""
    if rate <= 0:
        return np.ones(1)
    n = int(rate + 12 * rate ** 0.5 + 40)
    log_factorials = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n)))])
    cdf = np.minimum(np.cumsum(np.exp(np.arange(n) * np.log(rate) - rate - log_factorials)), 1.0)
    cdf[-1] = 1.0
    return cdf


def source_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, smoothing: float = 0.7,
                 total: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """``source``, its ``bytes`` of text and the ``rate`` that gives it its share of the mixture.

    The mixture holds ``total`` times the bytes of the table. Shares follow ``weights``, in which
    a source that is not named has none, or else each source's bytes to the power ``smoothing``,
    which raises small sources and lowers large ones. Null is a source like others; a source
    without any text has rate 0.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).cast("double").alias("bytes"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("bytes", F.lit(smoothing)))
    else:
        named = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        weighted = sizes.join(named, F.col("source").eqNullSafe(F.col("name")), "left").drop("name") \
            .fillna(0.0, ["weight"])
    weighted = staged(weighted, "weights")
    whole = weighted.agg(F.sum("bytes").alias("all_bytes"),
                         F.sum(F.when(F.col("bytes") > 0, F.col("weight"))).alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_bytes") * F.lit(float(total)) / F.col("bytes")
    usable = (F.col("bytes") > 0) & (F.col("all_weight") > 0)
    return weighted.crossJoin(F.broadcast(whole)).select(  # the totals are one row
        "source", "bytes", F.when(usable, rate).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 17, copy: str | None = None,
                doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Repeat each document by its Poisson count and shuffle the copies over the whole result.

    All columns of ``docs`` stay; ``copy`` names one more that counts a document's copies from 1.
    A source that ``rates`` lacks is left out. Rows that are equal in id and text get equal counts.
    The table of rates is read from files, so Spark broadcasts it only if it is small.
    """

    own = free_name(docs, "mixed")

    def with_cdf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cdf = [poisson_cdf(x).tolist() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cdf, pa.list_(pa.float64()))],
                                             names=[f"{own}_source", f"{own}_cdf"])

    counts = staged(rates.select("source", "rate").mapInArrow(with_cdf, f"{own}_source string, {own}_cdf array<double>"),
                    "rates")
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) / F.lit(float(1 << 53))
    times = F.size(F.filter(f"{own}_cdf", lambda p: p <= F.col(f"{own}_at")))
    place = F.xxhash64(F.lit(seed + 1), doc_id, text, f"{own}_copy")
    mixed = (docs.join(counts, docs[source].cast("string").eqNullSafe(F.col(f"{own}_source")))
             .withColumn(f"{own}_at", uniform).withColumn(f"{own}_times", times).where(f"{own}_times > 0")
             .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), f"{own}_times")).alias(f"{own}_copy"))
             .withColumn(f"{own}_place", place)
             .repartition(f"{own}_place").sortWithinPartitions(f"{own}_place"))
    return mixed.select(*docs.columns, *([F.col(f"{own}_copy").alias(copy)] if copy else []))
