"""Exact token counts of documents of any length.

A huge document is encoded in overlapping chunks, spread over tasks. Two neighbouring chunks are
spliced in their overlap at a stable boundary: a place where a non-space character meets white
space, which no token or split rule spans, so that the encodings on both sides of it do not
depend on each other. An overlap without such a place is widened until it has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.llm.encoding import PieceEncoder, piece_encoder
from amicus.llm.words import pieces, text_slices

# The longest UTF-8 character before a boundary decides whether it is one.
_CONTEXT = 4


def stable_boundary(overlap: bytes) -> int | None:
    """The first place in an overlap that both neighbours must see as a boundary, or None."""
    ends = pieces(pa.array([overlap], pa.binary()).cast(pa.large_binary()).view(pa.large_string())).ends
    ends = ends[(ends >= _CONTEXT) & (ends < len(overlap))]
    return int(ends[0]) if len(ends) else None


def overlapping_chunks(text: bytes, size: int, overlap: int) -> Iterator[tuple[int, int]]:
    """Byte ranges that cover a text; each shares an overlap with a stable boundary with the next."""

    def character(at: int) -> int:
        while at < len(text) and text[at] & 0xC0 == 0x80:
            at += 1
        return at

    start = end = 0
    while True:
        end, width = character(min(max(start, end - overlap) + size, len(text))), overlap
        while end < len(text) and stable_boundary(text[character(end - width):end]) is None:
            end, width = character(min(end + width, len(text))), 2 * width
        yield start, end
        if end == len(text):
            return
        start = character(end - width)


def spliced_count(encoder: PieceEncoder, chunk: bytes, before: int, after: int) -> tuple[int, int, int]:
    """Tokens of a chunk between its two splices, and where these lie in the chunk.

    ``before`` and ``after`` are the bytes it shares with its neighbours, 0 at a document's ends.
    """
    cut, counts = encoder.piece_counts(pa.array([chunk.decode("utf-8")], pa.large_string()))
    left = stable_boundary(chunk[:before]) if before else 0
    right = len(chunk) - after + stable_boundary(chunk[len(chunk) - after:]) if after else len(chunk)
    if not np.isin([x for x in (left, right) if 0 < x < len(chunk)], cut.ends).all():
        raise ValueError("neighbouring chunks do not align")
    return int(counts[(cut.ends > left) & (cut.ends <= right)].sum()), left, right


def count_tokens(docs: DataFrame, tokenizer: str, chunk_bytes: int = 1 << 15, overlap_bytes: int = 512,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row; a null text counts as empty.

    Counts are those of one library call on the whole text without added special tokens. Rows
    that repeat are counted and returned each. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            found = []
            for part in text_slices(batch.column(1)):
                cut, counts = encoder.piece_counts(part)
                found.append(np.diff(np.concatenate([[0], np.cumsum(counts)])[cut.text_offsets]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.concatenate([np.zeros(0, np.int64), *found]))],
                names=["doc_id", "n_bytes", "n_tokens"])

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = batch.column(1)[i].as_buffer().to_pybytes()
                ranges = list(overlapping_chunks(data, chunk_bytes, overlap_bytes))
                for at in range(0, len(ranges), 256):
                    part = ranges[at:at + 256]
                    own = pa.array([i] * len(part))
                    numbers = range(at, at + len(part))
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch.column(0).take(own), "n_bytes": batch.column(2).take(own),
                        "text_hash": batch.column(3).take(own),
                        "chunk": pa.array(numbers, pa.int32()),
                        "chunks": pa.array([len(ranges)] * len(part), pa.int32()),
                        "before": pa.array([ranges[k - 1][1] - ranges[k][0] if k else 0 for k in numbers], pa.int64()),
                        "after": pa.array([ranges[k][1] - ranges[k + 1][0] if k + 1 < len(ranges) else 0
                                           for k in numbers], pa.int64()),
                        "data": pa.array([data[a:b] for a, b in part], pa.binary())})

    def splice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            counts = [spliced_count(encoder, data, before, after)[0] for data, before, after in zip(
                *(batch.column(x).to_pylist() for x in ("data", "before", "after")), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(counts, pa.int64())], names=[*batch.schema.names[:5], "n_tokens"])

    kind = dict(rows.dtypes)["doc_id"]
    short = rows.where(F.col("n_bytes") <= chunk_bytes).mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long")
    key = f"doc_id {kind}, n_bytes long, text_hash long, chunk int, chunks int"
    chunks = rows.where(F.col("n_bytes") > chunk_bytes).withColumn("text_hash", F.xxhash64("text")) \
        .mapInArrow(chunk, f"{key}, before long, after long, data binary")
    spliced = chunks.repartition("text_hash", "chunk").mapInArrow(splice, f"{key}, n_tokens long")
    # A row that repeats gives each of its chunks as often as the row.
    huge = (spliced.groupBy("doc_id", "n_bytes", "text_hash", "chunks")
            .agg(F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n"))
            .withColumn("times", F.expr("cast(n div chunks as int)"))
            .select("doc_id", "n_bytes", F.expr("n_tokens div times").alias("n_tokens"),
                    F.explode(F.sequence(F.lit(1), "times")).alias("time")).drop("time"))
    return short.unionByName(huge)
