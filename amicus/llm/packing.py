"""Packing documents into as few fixed-length training sequences as possible.

Every partition packs its share best-fit decreasing and compares its count of sequences with
lower bounds from dual-feasible functions. Where the bound proves the count, the partition keeps
its sequences, all but the emptiest. Partitions with a gap keep their full sequences only. What is
given back is dealt anew over fewer partitions and packed again, until one partition holds it all
or packing it again saves nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.llm.encoding import piece_encoder
from amicus.llm.storage import staged
from amicus.llm.words import text_slices

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut only what is longer than ``capacity``.

    One row per piece. A null text counts as empty and gives the end id only; repeated rows give
    their pieces again; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            at = 0
            for rows in text_slices(batch.column(1)):
                ids, ends = encoder.encode(rows)
                found: list[tuple[int, int, int, int, int]] = []
                for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
                    data = ids[a:b].tobytes() + end
                    for piece, start in enumerate(range(0, b - a + 1, capacity)):
                        part = data[4 * start:4 * (start + capacity)]
                        found.append((at + i, piece, start, len(part) // 4, zlib.crc32(part)))
                at += len(rows)
                row, piece, start, length, crc = (pa.array(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).take(row), "piece": piece.cast(pa.int32()), "start": start,
                    "length": length, "ids_crc32": crc})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, packed in descending order into the fullest bin that has room."""
    bins = np.zeros(len(lengths), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = n = 0  # bit r is set when a bin with room r is open
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                open_rooms ^= 1 << room
        else:
            b, room, n = n, capacity, n + 1
        bins[i] = b
        if left := room - length:
            with_room[left].append(b)
            open_rooms |= 1 << left
    return bins


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that items need, the best of three families of dual-feasible functions.

    Such a function maps sizes so that whatever fits into one bin still does; so the mapped total,
    in bins, can be no more than the bins needed.
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)
    best = -(-int((sizes * counts).sum()) // capacity)
    for k in range(1, 21):
        # Sizes in units of 1 / k of a bin: exact multiples of 1 / (k + 1) stay, others round down.
        scaled = (k + 1) * sizes
        exact = scaled % capacity == 0
        total = int((np.where(exact, k * sizes, scaled // capacity * capacity) * counts).sum())
        best = max(best, -(-total // (k * capacity)))
    for small in np.unique(np.concatenate([sizes[2 * sizes <= capacity], [0]])):
        # Sizes below a threshold vanish; those that leave less than it in a bin fill the bin.
        mapped = np.where(sizes > capacity - small, capacity, np.where(sizes < small, 0, sizes))
        best = max(best, -(-int((mapped * counts).sum()) // capacity))
    return best


def pack(pieces: DataFrame, capacity: int, partition_rows: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Offsets in a sequence run from 0 without gaps. Rows that repeat are packed each. An empty
    table gives an empty result.
    """
    pieces = staged(pieces, "pieces")
    columns = pieces.columns
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + \
        ", sequence_id long, offset long, gap long, kept boolean"
    left, done, sequences, number = pieces, [], None, 0
    while True:
        n_rows = left.count()
        partitions = max(1, -(-n_rows // partition_rows))
        last = partitions == 1

        def pack_partition(batches: Iterator[pa.RecordBatch], number: int = number,
                           last: bool = last) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
            if table is None:
                return
            lengths = table.column("length").to_numpy().astype(np.int64)
            bins = best_fit(lengths, capacity)
            order = np.argsort(bins, kind="stable")
            bins, lengths = bins[order], lengths[order]
            room = capacity - np.bincount(bins, weights=lengths).astype(np.int64)
            gap = len(room) - fewest_bins(lengths, capacity)
            kept = np.full(len(room), last) | (room == 0 if gap else np.arange(len(room)) != room.argmax())
            before = np.cumsum(lengths) - lengths
            first = np.searchsorted(bins, np.arange(len(room)))
            sequence = (number << 52) + (TaskContext.get().partitionId() << 24) + bins
            packed = table.take(pa.array(order)).append_column("sequence_id", pa.array(sequence)) \
                .append_column("offset", pa.array(before - before[first][bins])) \
                .append_column("gap", pa.array(np.full(len(bins), gap))) \
                .append_column("kept", pa.array(kept[bins]))
            yield from packed.to_batches(max_chunksize=10_000)

        packed = staged(left.repartition(partitions).mapInArrow(pack_partition, schema), "packed")
        given_back = packed.where(~F.col("kept"))
        if last:
            done.append(packed)
            break
        now = given_back.select("sequence_id").distinct().count()
        if sequences is not None and now >= sequences:
            done.append(packed)  # packing these again saved nothing
            break
        done.append(packed.where("kept"))
        left, sequences, number = given_back.select(*columns), now, number + 1
        if not now:
            break
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select(*columns, "sequence_id", "offset")
