"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

A text is encoded whole by both tokenizers: one that works on bytes and is given a blank before the text,
and one that puts the blank there itself. Where tokens of both end at the same byte and a token that begins with
a blank follows, the text is cut into windows of about a word. Windows recur, so each is aligned once
and looked up by its two runs of token ids afterwards. Inside a window, every byte at which tokens of both end
closes a group, and all tokens of a group are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.llm.encoding import PieceEncoder
from amicus.llm.storage import staged
from amicus.llm.words import blank_pieces, mix, run_hashes, text_bytes, text_slices

MAX_PIECES = 1_000_000  # for each of the two encoders
WINDOW_TABLE_BYTES = 100 << 20
_WINDOW_BYTES = 200  # what a remembered window takes beside its text
_SLICE_BYTES = 2 << 20
_BLANK = 0x20


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte.

    Printable bytes of Latin-1 stand for themselves, the others for the letters from U+0100 on.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


class TokenBytes:
    """The bytes of every token of a vocabulary, to join them for whole columns at once."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self._data[np.repeat(self._starts[ids] - (ends - lengths), lengths) + np.arange(lengths.sum())]


class ByteEncoder(PieceEncoder):
    """A byte-level tokenizer for which special strings in a text are plain text."""

    def __init__(self, path: str):
        super().__init__(path, MAX_PIECES)
        self._tokenizer.encode_special_tokens = True
        letters = _byte_letters()
        names = [self._tokenizer.id_to_token(i) or "" for i in range(self.vocabulary_size())]
        self.tokens = TokenBytes([bytes(letters[c] for c in x) if letters.keys() >= set(x) else x.encode() for x in names])


class BlankEncoder(PieceEncoder):
    """A sentencepiece model that puts a blank before each text and has no token with a blank after
    another character, so that what follows such a blank is encoded by itself."""

    _cut = staticmethod(blank_pieces)

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self._model = SentencePieceProcessor(model_file=path)
        self._max_pieces = MAX_PIECES
        self._clear()
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any("▁" in x.lstrip("▁") for x in names):
            raise ValueError(f"{path} holds tokens that span a blank")
        self.tokens = TokenBytes([bytes([int(x[1:-1], 16)]) if self._model.is_byte(i)
                                  else x.replace("▁", " ").encode() for i, x in enumerate(names)])

    def vocabulary_size(self) -> int:
        return self._model.get_piece_size()

    def library_ids(self, text: str) -> np.ndarray:
        # The model adds no blank to an empty text.
        ids = self._model.encode(text.removeprefix(" ")) if text != " " else [self._model.piece_to_id("▁")]
        return np.array(ids, dtype="<u4")

    def _encode_joined(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self._model.encode([x.removeprefix(" ") for x in found], num_threads=1)
        counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        return np.fromiter((i for x in ids for i in x), dtype="<u4", count=counts.sum()), counts


def _runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The positions of all runs ``start .. end - 1``, one after another."""
    lengths = ends - starts
    until = np.cumsum(lengths)
    return np.repeat(starts - (until - lengths), lengths) + np.arange(lengths.sum())


@dataclass
class Side:
    """One tokenizer's tokens of a text column: ids, the group of each, and the tokens of each window."""

    ids: np.ndarray
    groups: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def of_windows(self, windows: np.ndarray) -> Side:
        """The tokens of some windows alone."""
        at, lengths = _runs(self.first[windows], self.last[windows]), self.last[windows] - self.first[windows]
        last = np.cumsum(lengths)
        return Side(self.ids[at].astype(np.int64), self.groups[at], last - lengths, last)

    def distinct(self, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, id and number of occurrences of each different id in a group."""
        keys, times = np.unique(self.groups * base + self.ids, return_counts=True)
        return keys // base, keys % base, times


class Windows:
    """Aligned windows, told apart by a 64-bit hash of their two runs of ids.

    A window has a text of its groups, their number, and its linked pairs ``a * pair_base + b`` with how
    often each is linked. The table starts afresh when it is full.
    """

    def __init__(self, a: TokenBytes, b: TokenBytes):
        self.pair_base = len(b.lengths)
        self._ids = max(len(a.lengths), self.pair_base)
        # Each id as text, followed by what can come after it.
        self._names = TokenBytes([f"{i}{mark}".encode() for mark in ",|;" for i in range(self._ids)])
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int64)
        self.texts: list[bytes] = []
        self.groups, self.pair_starts, self.pair_counts, self.pairs, self.times = (np.zeros(0, np.int64) for _ in range(5))
        self._bytes = 0

    def _align(self, a: Side, b: Side) -> None:
        """Add windows given by the tokens of each, all groups numbered in order."""
        groups = np.concatenate([a.groups, b.groups])
        # A group's tokens of the first kind, then those of the second; a mark tells what follows each.
        side = np.repeat([0, 1], [len(a.ids), len(b.ids)])
        order = np.argsort(groups * 2 + side, kind="stable")
        turn = (groups * 2 + side)[order]
        marks = np.where(np.append(turn[1:] != turn[:-1], True), 1 + side[order], 0)
        written = marks * self._ids + np.concatenate([a.ids, b.ids])[order]
        ends = np.cumsum(self._names.lengths[written])[a.last + b.last - 1]
        text = self._names.joined(written).tobytes()
        starts = [0, *ends[:-1].tolist()]
        self.texts += [text[s:e - 1] for s, e in zip(starts, ends.tolist(), strict=True)]
        self._bytes += len(text) + _WINDOW_BYTES * len(ends)

        group_a, id_a, times_a = a.distinct(self._ids)
        group_b, id_b, times_b = b.distinct(self._ids)
        from_b, to_b = (np.searchsorted(group_b, group_a, side=x) for x in ("left", "right"))
        at_a, at_b = np.repeat(np.arange(len(group_a)), to_b - from_b), _runs(from_b, to_b)
        pairs, times = id_a[at_a] * self.pair_base + id_b[at_b], times_a[at_a] * times_b[at_b]
        last_group = a.groups[a.last - 1]
        until = np.searchsorted(group_a[at_a], last_group, side="right")
        counts = np.diff(until, prepend=0)
        for name, new in (("groups", last_group - a.groups[a.first] + 1), ("pair_counts", counts),
                          ("pair_starts", len(self.pairs) + until - counts), ("pairs", pairs), ("times", times)):
            setattr(self, name, np.concatenate([getattr(self, name), new]))

    def places(self, a: Side, b: Side) -> np.ndarray:
        """The table's row for each window."""
        keys = mix(run_hashes(a.ids, a.first, a.last) * np.uint64(3) + run_hashes(b.ids, b.first, b.last))
        distinct, first, back = np.unique(keys, return_index=True, return_inverse=True)
        if self._bytes > WINDOW_TABLE_BYTES:
            self._clear()
        at = np.searchsorted(self._keys, distinct)
        new = np.append(self._keys, 0)[at] != distinct
        new |= at == len(self._keys)
        if new.any():
            order = np.argsort(first[new])
            rows = len(self.texts) + np.argsort(order)
            self._align(*(x.of_windows(first[new][order]) for x in (a, b)))
            keys = np.concatenate([self._keys, distinct[new]])
            by_key = np.argsort(keys, kind="stable")
            self._keys, self._rows = keys[by_key], np.concatenate([self._rows, rows])[by_key]
            at = np.searchsorted(self._keys, distinct)
        return self._rows[at][back]


@lru_cache(maxsize=2)
def encoders(byte_tokenizer: str, blank_tokenizer: str) -> tuple[ByteEncoder, BlankEncoder, Windows]:
    """Kept while the Python process is reused."""
    a, b = ByteEncoder(byte_tokenizer), BlankEncoder(blank_tokenizer)
    return a, b, Windows(a.tokens, b.tokens)


_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")


def _empty(rows: int) -> dict[str, np.ndarray | list]:
    return {x: np.zeros(rows, dtype=np.int64) for x in _COLUMNS} | {
        "groups_sha256": [""] * rows, "pair_counts": np.zeros(rows, dtype=np.int64),
        "pair": np.zeros(0, dtype=np.int64), "times": np.zeros(0, dtype=np.int64)}


def align_texts(texts: pa.Array, a: ByteEncoder, b: BlankEncoder, windows: Windows) -> dict[str, np.ndarray | list]:
    """Counts, digest and linked pairs of each text; nothing for texts that do not come back from both tokenizers."""
    data, starts = text_bytes(texts)
    fits = np.diff(starts) > 0
    if fits.all() and len(texts):
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts.cast(pa.large_string()),
                                             pa.scalar("", pa.large_string()))
        data, starts = text_bytes(spaced)
        (ids_a, of_a), (ids_b, of_b) = a.encode(spaced), b.encode(spaced)
        ends_a, ends_b = np.cumsum(a.tokens.lengths[ids_a]), np.cumsum(b.tokens.lengths[ids_b])
        for ends, of in ((ends_a, of_a), (ends_b, of_b)):
            fits &= np.diff(np.concatenate([[0], ends])[of]) == np.diff(starts)
        if fits.all():
            differ = np.flatnonzero((a.tokens.joined(ids_a) != data) | (b.tokens.joined(ids_b) != data))
            fits[np.searchsorted(starts, differ, side="right") - 1] = False
    if not fits.all():
        found, part = _empty(len(texts)), align_texts(texts.filter(pa.array(fits)), a, b, windows)
        for x in (*_COLUMNS, "pair_counts"):
            found[x][fits] = part[x]
        for i, digest in zip(np.flatnonzero(fits).tolist(), part["groups_sha256"], strict=True):
            found["groups_sha256"][i] = digest
        return found | {"pair": part["pair"], "times": part["times"]}
    if not len(texts):
        return _empty(0)

    closed = np.zeros((2, len(data) + 1), dtype=bool)
    closed[0, ends_a] = closed[1, ends_b] = True
    shared = closed.all(axis=0)
    # Every text begins with a blank, so its end is an anchor too.
    anchors = np.flatnonzero(shared & np.append(data == _BLANK, True))
    sides = []
    for ids, ends in ((ids_a, ends_a), (ids_b, ends_b)):
        last = np.searchsorted(ends, anchors) + 1
        groups = np.cumsum(shared[ends]) - shared[ends]
        sides.append(Side(ids, groups, np.concatenate([[0], last[:-1]]), last))
    rows = windows.places(*sides)

    until = np.searchsorted(anchors, starts[1:], side="right")
    bounds = np.concatenate([[0], until])
    names = list(map(windows.texts.__getitem__, rows.tolist()))
    digests = [hashlib.sha256(b";".join(names[s:e])).hexdigest() for s, e in zip(bounds[:-1], until, strict=True)]
    # How often each text holds each window, then the pairs of these windows added up.
    size = len(windows.texts)
    keys, held = np.unique(np.repeat(np.arange(len(texts)), np.diff(bounds)) * size + rows, return_counts=True)
    text, row = keys // size, keys % size
    counts = windows.pair_counts[row]
    at = _runs(windows.pair_starts[row], windows.pair_starts[row] + counts)
    keys = np.repeat(text, counts) * (len(a.tokens.lengths) * windows.pair_base) + windows.pairs[at]
    order = np.argsort(keys)
    keys, times = keys[order], (np.repeat(held, counts) * windows.times[at])[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    times, keys = np.add.reduceat(times, first), keys[first]
    text, pair = np.divmod(keys, len(a.tokens.lengths) * windows.pair_base)
    return {"n_a": np.diff(of_a), "n_b": np.diff(of_b), "groups_sha256": digests,
            "n_groups": np.diff(np.concatenate([[0], np.cumsum(windows.groups[rows])])[bounds]),
            "n_links": np.bincount(text, times, len(texts)).astype(np.int64),
            "pair_counts": np.bincount(text, minlength=len(texts)), "pair": pair, "times": times}


def aligned_documents(docs: DataFrame, byte_tokenizer: str, blank_tokenizer: str, doc_id: str, text: str) -> DataFrame:
    """Each row's counts and digest, and its linked pairs ``a * pair_base + b`` with how often each is linked."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = encoders(byte_tokenizer, blank_tokenizer)
        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text"), _SLICE_BYTES):
                found = align_texts(part, *tools)
                offsets = pa.array(np.concatenate([[0], np.cumsum(found.pop("pair_counts"))]), pa.int32())
                lists = {x: pa.ListArray.from_arrays(offsets, pa.array(found.pop(x), pa.int64())) for x in ("pair", "times")}
                own = batch.slice(done, len(part))
                done += len(part)
                yield pa.RecordBatch.from_pydict({"row": own.column("row"), "doc_id": own.column("doc_id")}
                                                 | {x: found[x] for x in (*_COLUMNS, "groups_sha256")} | lists)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                       F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(align, f"row long, doc_id {dict(rows.dtypes)['doc_id']}, n_a long, n_b long, n_groups long, "
                                  "n_links long, groups_sha256 string, pair array<long>, times array<long>")


def align_tokens(docs: DataFrame, byte_tokenizer: str, blank_tokenizer: str, doc_id: str = "doc_id",
                 text: str = "text") -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizers correspond: in each document, and over all of them.

    The first table has for every row ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and of links,
    a digest of the groups, ``n_best``, the links whose pair is the commonest of its first token, and
    ``count_sum``, the links' summed counts. The second has ``token_a``, ``token_b``, ``documents``, the number of
    rows that hold the pair linked, and ``best``.

    Null and empty texts have no tokens, nor have texts that one of the tokenizers does not give back
    byte by byte. Rows that repeat count each. Other columns are ignored.
    """
    aligned = staged(aligned_documents(docs, byte_tokenizer, blank_tokenizer, doc_id, text), "aligned-tokens")
    base = encoders(byte_tokenizer, blank_tokenizer)[2].pair_base
    held = staged(aligned.select(F.explode("pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
                  .withColumn("token_a", F.expr(f"pair div {base}")), "linked-pairs")
    most = held.groupBy("token_a").agg(F.max("documents").alias("most"))
    pairs = staged(held.join(most, "token_a").withColumn("best", F.col("documents") == F.col("most")).drop("most"), "pairs")

    links = aligned.select("row", F.explode(F.arrays_zip("pair", "times")).alias("link")) \
        .select("row", "link.pair", "link.times")
    sums = links.join(pairs, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    whole = aligned.drop("pair", "times").join(sums, "row", "left").select(
        "doc_id", *_COLUMNS, *(F.coalesce(x, F.lit(0)).alias(x) for x in ("n_best", "count_sum")), "groups_sha256")
    return whole, pairs.select("token_a", F.expr(f"cast(pair % {base} as long)").alias("token_b"), "documents", "best")
