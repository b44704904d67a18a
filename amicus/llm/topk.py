"""Exact top-k search by inner product: locate each query's k-th score, then filter.

Vectors are scored block against block. Rounds of score histograms, summed over all blocks,
narrow the range that holds a query's k-th highest score until it is one number; each round
divides the range by ``BINS``. A last pass returns what scores above it, and ties by smallest id.
No query's scores are ever kept or sorted whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amicus.llm.storage import staged

BINS = 4096
# Scaled vectors are shorter than this, so that all scores and their differences fit in 64 bits.
MAX_LENGTH = 2 ** 30
_EXACT = 2 ** 53


def scaled_vectors(vectors: DataFrame, scale: int, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and its components as integers floor(scale * x).

    Vectors that are null, hold a null, NaN or infinite component, or reach ``MAX_LENGTH`` when
    scaled are left out.
    """
    x = F.col(embedding).cast("array<double>")
    # A null component makes the sum null, and NaN counts as larger than any number.
    squares = F.aggregate(x, F.lit(0.0), lambda total, v: total + v * scale * v * scale)
    return vectors.where(squares < float(MAX_LENGTH) ** 2).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("v"))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows with the same number of components, many to a block; further columns are packed along."""
    extra = [c for c in vectors.columns if c not in ("vec_id", "v")]

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("v").offsets.to_numpy())
            for size in np.unique(sizes):
                found = np.flatnonzero(sizes == size)
                for i in range(0, len(found), rows):
                    part = batch.take(pa.array(found[i:i + rows]))
                    values = part.column("v").flatten().to_numpy().astype("<i8")
                    norm = float(np.sqrt((values.reshape(len(part), -1).astype(float) ** 2).sum(1)).max(initial=0))
                    yield pa.RecordBatch.from_pydict(
                        {"size": pa.array([size], pa.int32()), "norm": [norm], "v": [values.tobytes()]}
                        | {c: [part.column(c).to_numpy().astype("<i8").tobytes()] for c in ("vec_id", *extra)})

    return vectors.mapInArrow(block, "size int, norm double, v binary, vec_id binary"
                              + "".join(f", {c} binary" for c in extra))


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and exact scores; a query's own row is marked by the lowest number."""
    q_ids, c_ids = (np.frombuffer(row[x], dtype="<i8") for x in ("query_id", "vec_id"))
    q, c = (np.frombuffer(row[x], dtype="<i8").reshape(len(ids), -1) for x, ids in (("q", q_ids), ("v", c_ids)))
    exact = row["q_norm"] * row["norm"] < _EXACT
    scores = (q.astype(float) @ c.astype(float).T).astype(np.int64) if exact else q @ c.T
    scores[q_ids[:, None] == c_ids[None, :]] = np.iinfo(np.int64).min
    return q_ids, c_ids, scores


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(j)[i].as_py() for j, name in enumerate(batch.schema.names)}
            if row["size"] == row["q_size"]:
                yield row


def _histograms(pairs: DataFrame, k: int) -> DataFrame:
    """Per query, how many scores fall into each bin of its range.

    A block tells only of bins down to its own k-th score, below which no k-th score can lie.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _pair_rows(batches):
            q_ids, _, scores = _scores(row)
            low, width = (np.frombuffer(row[x], dtype="<i8")[:, None] for x in ("low", "width"))
            own = scores == np.iinfo(np.int64).min
            bins = np.where(own | (scores < low), -1, (np.maximum(scores, low) - low) // width)
            top = min(k, bins.shape[1])
            least = np.partition(bins, bins.shape[1] - top, axis=1)[:, -top][:, None]
            i, j = np.nonzero((bins >= np.maximum(least, 0)) & (bins < BINS))
            keys, counts = np.unique(i * BINS + bins[i, j], return_counts=True)
            above = (bins >= BINS).sum(1)
            yield pa.RecordBatch.from_pydict({
                "query_id": np.concatenate([q_ids[keys // BINS], q_ids[above > 0]]),
                "bin": np.concatenate([keys % BINS, np.full((above > 0).sum(), BINS)]),
                "n": np.concatenate([counts, above[above > 0]])})

    return pairs.mapInArrow(count, "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))


def _winners(pairs: DataFrame, k: int) -> DataFrame:
    """What scores above each query's k-th score, and of its equals the k smallest ids of a block."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _pair_rows(batches):
            q_ids, c_ids, scores = _scores(row)
            order = np.argsort(c_ids, kind="stable")
            c_ids, scores = c_ids[order], scores[:, order]
            kth = np.frombuffer(row["low"], dtype="<i8")[:, None]
            equal = scores == kth
            i, j = np.nonzero((scores > kth) | equal & (np.cumsum(equal, axis=1) <= k))
            real = scores[i, j] != np.iinfo(np.int64).min
            i, j = i[real], j[real]
            yield pa.RecordBatch.from_pydict({"query_id": q_ids[i], "vec_id": c_ids[j], "score": scores[i, j]})

    return pairs.mapInArrow(select, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
          vec_id: str = "vec_id", embedding: str = "embedding", block_rows: int = 4096) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k best other vectors.

    Scores are integer inner products of the scaled vectors; ties go to the smaller id. Vectors
    with nulls or non-finite components take no part, nor do those whose scores might not fit in
    64 bits (``MAX_LENGTH``). Vectors with more or fewer components than the query's are no
    candidates for it. With fewer than k candidates all are returned. A row is
    never a candidate for a query with its own id. Query ids are taken to be unique.
    """
    clean = scaled_vectors(vectors, scale, vec_id, embedding)
    candidates = staged(_blocks(clean, block_rows), "vectors")
    queries = staged(scaled_vectors(vectors.where(is_query), scale, vec_id, embedding), "queries")
    norm = candidates.agg(F.max("norm")).first()[0]
    # No score lies further from 0 than the product of the two longest vectors.
    bound = int((norm or 0) ** 2) + 2
    width = -(-2 * bound // BINS)
    ranges = queries.select(F.col("vec_id").alias("query_id"), F.lit(-bound).cast("long").alias("low"))
    query_blocks = max(1, -(-queries.count() // 1024))

    def pairs() -> DataFrame:
        state = queries.join(ranges, queries["vec_id"] == ranges["query_id"]).select(
            "vec_id", "v", "low", F.lit(width).cast("long").alias("width"))
        packed = _blocks(state.repartition(query_blocks), 1024).select(
            F.col("size").alias("q_size"), F.col("norm").alias("q_norm"), F.col("v").alias("q"),
            F.col("vec_id").alias("query_id"), "low", "width")
        return candidates.crossJoin(staged(packed, "query-blocks"))  # blocks of vectors, not rows

    while True:
        from_top = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        reached = _histograms(pairs(), k).withColumn("reached", F.sum("n").over(from_top)).where(F.col("reached") >= k)
        found = reached.groupBy(F.col("query_id").alias("found_id")).agg(F.max("bin").alias("bin"))
        # With fewer than k candidates in all, the range stays at the lowest score.
        ranges = staged(ranges.join(found, F.col("query_id") == F.col("found_id"), "left").select(
            "query_id", (F.col("low") + F.coalesce("bin", F.lit(0)) * width).alias("low")), "ranges")
        if width == 1:
            break
        width = -(-width // BINS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return _winners(pairs(), k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
