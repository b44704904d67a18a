"""Token ids in binary files from which a reader decompresses only the documents it asks for.

A file holds one Zstandard frame per document, then its seek table in a skippable frame, so that
any Zstandard tool can still unpack the whole file. The table has one record per document (see
``RECORD``) with the frame's place, its id count and a CRC-32 of the unpacked bytes. Ids take two
bytes each where the vocabulary allows it, else four. The last 16 bytes of a file are the number
of documents (8 bytes), the bytes per id (4) and the mark ``TOKF``.

Files follow ascending document ids: null ids first, repeated ids next to each other. A ``files``
table beside them lists the finished files, so leftovers of lost tasks are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amicus.llm.encoding import piece_encoder
from amicus.llm.storage import arrow_path
from amicus.llm.words import text_slices

RECORD = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("offset", "<u8"), ("size", "<u4"),
                   ("n_tokens", "<u8"), ("checksum", "<u4")])
FOOTER = "<QI4s"
FOOTER_BYTES = struct.calcsize(FOOTER)
MARK = b"TOKF"
SKIPPABLE = 0x184D2A5E
FILES = "part int, path string, n_documents long, n_tokens long"
FRAMES = ("path string, doc_id long, start long, frame_offset long, frame_size long, n_tokens long, "
          "checksum long, id_bytes int")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, level: int = 3,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts, append ``end_id`` to each, and write them in ascending document order.

    A null text counts as empty and holds the end id only. Other columns are ignored. An empty
    table gives a folder without documents.
    """
    folder = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark import TaskContext

        encoder = piece_encoder(tokenizer)
        width = "<u2" if max(encoder.vocabulary_size(), end_id + 1) <= 1 << 16 else "<u4"
        compressor = zstandard.ZstdCompressor(level=level, write_checksum=False)
        part = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.ztok"
        records, at, out = [], 0, None
        for batch in batches:
            for rows in text_slices(batch.column(1)):
                ids, ends = encoder.encode(rows)
                ids = ids.astype(width)
                last = np.array([end_id], dtype=width).tobytes()
                found = np.zeros(len(rows), dtype=RECORD)
                frames = []
                for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
                    raw = ids[a:b].tobytes() + last
                    frames.append(frame := compressor.compress(raw))
                    found[i] = (0, 0, at, len(frame), b - a + 1, zlib.crc32(raw))
                    at += len(frame)
                if out is None:
                    system, name = arrow_path(path)
                    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
                    out = system.open_output_stream(name)
                out.write(b"".join(frames))
                records.append(found)
            keys = batch.column(0)
            if batch.num_rows:
                recent, n = [], 0
                while n < batch.num_rows:
                    recent.append(records.pop())
                    n += len(recent[-1])
                merged = np.concatenate(recent[::-1])
                merged["doc_id"] = keys.fill_null(0).to_numpy()
                merged["has_id"] = keys.is_valid().to_numpy(zero_copy_only=False)
                records.append(merged)
        if out is None:
            return
        table = np.concatenate(records)
        payload = table.tobytes() + struct.pack(FOOTER, len(table), np.dtype(width).itemsize, MARK)
        out.write(struct.pack("<II", SKIPPABLE, len(payload)) + payload)
        out.close()
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "path": [path], "n_documents": [len(table)],
            "n_tokens": [int(table["n_tokens"].sum())]})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(write, FILES).write.parquet(f"{folder}/files")


def seek_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: its id, how many ids come before it, and where its frame is."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                system, name = arrow_path(path)
                with system.open_input_file(name) as f:
                    f.seek(f.size() - FOOTER_BYTES)
                    n, id_bytes, mark = struct.unpack(FOOTER, f.read(FOOTER_BYTES))
                    if mark != MARK:
                        raise ValueError(f"{path} is not a complete token file")
                    f.seek(f.size() - FOOTER_BYTES - n * RECORD.itemsize)
                    table = np.frombuffer(f.read(n * RECORD.itemsize), dtype=RECORD)
                counts = table["n_tokens"].astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "path": [path] * n,
                    "doc_id": pa.array(table["doc_id"], mask=table["has_id"] == 0),
                    "start": before + np.cumsum(counts) - counts,
                    "frame_offset": table["offset"].astype(np.int64),
                    "frame_size": table["size"].astype(np.int64),
                    "n_tokens": counts,
                    "checksum": table["checksum"].astype(np.int64),
                    "id_bytes": np.full(n, id_bytes, dtype=np.int32)})

    files = spark.read.schema(FILES).parquet(f"{folder.rstrip('/')}/files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path").mapInArrow(read, FRAMES)


def read_documents(frames: DataFrame) -> DataFrame:
    """The ids of the documents that the given rows of ``seek_table`` name.

    ``ids`` holds little-endian unsigned 32-bit ids. Only these documents' frames are read and
    unpacked; a frame that does not match its checksum fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        opened, f = None, None
        for batch in batches:
            for rows in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                path, doc, start, offset, size, n_tokens, checksum, width = (c.to_pylist() for c in rows.columns)
                ids = []
                for i in range(rows.num_rows):
                    if path[i] != opened:
                        if f:
                            f.close()
                        system, name = arrow_path(path[i])
                        opened, f = path[i], system.open_input_file(name)
                    raw = unpack(f.read_at(size[i], offset[i]), max_output_size=n_tokens[i] * width[i])
                    if zlib.crc32(raw) != checksum[i]:
                        raise ValueError(f"document {doc[i]} in {path[i]} is damaged")
                    ids.append(np.frombuffer(raw, dtype=f"<u{width[i]}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column(1), "start": rows.column(2), "ids": pa.array(ids, pa.binary())})
        if f:
            f.close()

    return frames.select(*[x.split()[0] for x in FRAMES.split(", ")]) \
        .mapInArrow(read, "doc_id long, start long, ids binary")
