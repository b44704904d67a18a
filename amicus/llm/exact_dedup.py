"""Exact duplicates of whole texts by an extendible-hash index on shared files.

1. Each task collapses the copies that it meets itself, so a text that fills a third of the table
   reaches the index a few times only, with the ids of its copies beside it.
2. The entries go to bucket files by the leading bits of a 64-bit key. Buckets over their capacity
   are split by further bits, which doubles the directory where it is not yet that deep.
3. An owner task per bucket reads its file in key order, chains the different texts of a key, and
   tells them apart by comparing their bytes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.llm.storage import arrow_path
from amicus.llm.words import text_slices
from amicus.session import new_work_dir

# Runs of white space that are not already one space.
_RUNS = re.compile(rb"[\x20\x09-\x0D]{2,}|[\x09-\x0D]")
_ENTRY = "key long, text binary, text_sha256 string, keep_id long, copies long, members array<long>"
_BUCKET = "bits int, bucket long, path string, bytes long, keys long"


def collapse_copies(docs: DataFrame, key_bits: int, memory_bytes: int, doc_id: str, text: str) -> DataFrame:
    """One row per different normalised text that a task meets, with the ids of its copies.

    A task remembers texts up to ``memory_bytes`` and then starts afresh.
    """
    entry = pa.schema([("key", pa.int64()), ("text", pa.binary()), ("text_sha256", pa.string()),
                       ("keep_id", pa.int64()), ("copies", pa.int64()), ("members", pa.list_(pa.int64()))])

    def entries(found: dict[bytes, list]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for normal, members in found.items():
            digest = hashlib.sha256(normal).digest()
            key = int.from_bytes(digest[:8], "big") >> (64 - key_bits) << (64 - key_bits)
            ids = [x for x in members if x is not None]
            rows.append((key - (1 << 64) if key >> 63 else key, normal, digest.hex(),
                         min(ids) if ids else None, len(members), members))
            size += len(normal)
            if size > 4 << 20 or len(rows) >= 5000:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                    zip(*rows, strict=True), entry.types, strict=True)], schema=entry)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*rows, strict=True), entry.types, strict=True)], schema=entry)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, list] = {}
        used = 0
        for batch in batches:
            ids, at = batch.column(0).to_pylist(), 0
            for rows in text_slices(batch.column(1)):
                for raw in rows.cast(pa.binary()).to_pylist():
                    normal = _RUNS.sub(b" ", raw or b"")
                    if normal in found:
                        found[normal].append(ids[at])
                    else:
                        found[normal] = [ids[at]]
                        used += len(normal) + 200
                    at += 1
                if used > memory_bytes:
                    yield from entries(found)
                    found, used = {}, 0
        yield from entries(found)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(collapse, _ENTRY)


def write_buckets(entries: DataFrame, bits: int, folder: str) -> DataFrame:
    """Write entries to one file per bucket of the ``bits`` leading key bits, in key order.

    The rows list the files of finished tasks; files that a lost task leaves are never read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        from pyarrow import ipc

        options = ipc.IpcWriteOptions(compression="zstd")
        bucket, writer, out, told = None, None, None, []

        def finish() -> None:
            if writer:
                writer.close()
                out.close()

        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            buckets = keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), dtype=np.uint64)
            edges = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(keys)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if a == b:
                    continue
                if buckets[a] != bucket:
                    finish()
                    bucket = buckets[a]
                    path = f"{folder}/{bits}-{int(bucket):x}-{uuid.uuid4().hex}.arrow"
                    system, name = arrow_path(path)
                    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
                    out = system.open_output_stream(name)
                    writer = ipc.new_stream(out, batch.schema, options=options)
                    told.append([bits, int(bucket), path, 0, 0, None])
                part = batch.slice(a, b - a)
                writer.write_batch(part)
                row = told[-1]
                row[3] += part.column("text").nbytes + part.column("members").nbytes
                row[4] += int((np.diff(keys[a:b]) != 0).sum()) + (keys[a] != row[5])
                row[5] = keys[b - 1]
        finish()
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in told], t) for i, t in enumerate(
                (pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
            names=["bits", "bucket", "path", "bytes", "keys"])

    bucket = F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")
    dealt = entries.withColumn("bucket", bucket).repartition(1 << bits, "bucket").sortWithinPartitions("bucket", "key")
    path = new_work_dir(entries.sparkSession, "directory")
    dealt.drop("bucket").mapInArrow(write, _BUCKET).write.parquet(path)
    return entries.sparkSession.read.schema(_BUCKET).parquet(path)


def read_entries(buckets: DataFrame) -> DataFrame:
    """The entries of the given bucket files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import ipc

        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = arrow_path(path)
                with system.open_input_stream(name) as f:
                    yield from ipc.open_stream(f)

    return buckets.select("path").repartition(buckets.count(), "path").mapInArrow(read, _ENTRY)


def resolve_buckets(buckets: DataFrame) -> DataFrame:
    """For each entry: the copy that stays, the size of its group and the ids it stands for.

    An owner task reads its file twice: first to chain the texts of each key and sum up their
    copies, then to answer. It holds one key's different texts at a time and a few numbers per entry.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import ipc

        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, name = arrow_path(path)
            place, keep, size, key, chain = [], [], [], None, {}
            with system.open_input_stream(name) as f:
                for batch in ipc.open_stream(f):
                    for k, text, first, copies in zip(*(batch.column(x).to_pylist() for x in (
                            "key", "text", "keep_id", "copies")), strict=True):
                        if k != key:
                            key, chain = k, {}
                        if text not in chain:  # equal hash first, then equal bytes
                            chain[text] = len(keep)
                            keep.append(first)
                            size.append(0)
                        at = chain[text]
                        place.append(at)
                        size[at] += copies
                        if first is not None and (keep[at] is None or first < keep[at]):
                            keep[at] = first
            at = 0
            with system.open_input_stream(name) as f:
                for batch in ipc.open_stream(f):
                    own_places = place[at:at + batch.num_rows]
                    at += batch.num_rows
                    yield pa.RecordBatch.from_pydict({
                        "members": batch.column("members"), "text_sha256": batch.column("text_sha256"),
                        "keep_id": pa.array([keep[p] for p in own_places], pa.int64()),
                        "group_size": pa.array([size[p] for p in own_places], pa.int64())})

    return buckets.select("path").repartition(max(1, buckets.count())) \
        .mapInArrow(own, "members array<long>, text_sha256 string, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame, bucket_bytes: int = 64 << 20, first_bits: int | None = None,
                     memory_bytes: int = 32 << 20, key_bits: int = 64,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are equal when they are after each run of ASCII white space becomes one space; null
    counts as empty. Of equal texts the smallest id stays. Ids are taken to be unique: rows that
    repeat an id with the same text are all marked as kept. Rows without an id stay only where no copy has one.
    Other columns are ignored.

    Buckets hold up to ``bucket_bytes``; one whose entries share a single key is not split further.
    The directory starts as deep as the size of all texts suggests, unless ``first_bits`` is given.
    """
    if first_bits is None:
        size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
        first_bits = min(key_bits, max(0, (2 * size // bucket_bytes).bit_length()))
    folder = new_work_dir(docs.sparkSession, "index")
    entries, bits, leaves = collapse_copies(docs, key_bits, memory_bytes, doc_id, text), first_bits, []
    while True:
        buckets = write_buckets(entries, bits, folder)
        overfull = (F.col("bytes") > bucket_bytes) & (F.col("keys") > 1) & F.lit(bits < key_bits)
        leaves.append(buckets.where(~overfull))
        if bits >= key_bits or buckets.where(overfull).isEmpty():
            break
        entries, bits = read_entries(buckets.where(overfull)), bits + 1
    directory = leaves[0]
    for more in leaves[1:]:
        directory = directory.unionByName(more)
    # Entries with many members spread before these become rows.
    spread = resolve_buckets(directory).repartition(docs.sparkSession.sparkContext.defaultParallelism * 2)
    rows = spread.select(F.explode("members").alias("doc_id"), "keep_id", "group_size", "text_sha256")
    return rows.select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of a table with unique ids whose text no smaller id has; rows without an id stay."""
    doc_id = options.get("doc_id", "doc_id")
    dropped = exact_duplicates(docs, **options).where(~F.col("kept")).select(F.col("doc_id").alias(doc_id))
    return docs.join(dropped, doc_id, "left_anti")
