"""A hierarchical Pitman-Yor language model over whole corpora, and the scores it gives to texts.

Every word is a customer in the restaurant of its context: the word before it in the text. All
context restaurants share one parent, to which each table sends a customer, and
whose own base is uniform over the vocabulary and one unknown word. Gibbs sweeps seat
the customers anew; predictive probabilities are averaged over the sweeps after the first.

Words are dealt to owners by their hash, so every context of a word is in one place. A restaurant has words
of many owners: they send its customers and tables to the bucket of its context, which answers
with the sums. Only restaurants with repeated pairs of words can change, so only those are told of
in every sweep. Seats are not stored: with the sums of the earlier sweeps and its seed an owner repeats them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amicus.llm.storage import staged
from amicus.llm.words import lower_words, mix, text_slices

SWEEPS = 4
CONTEXT_STRENGTH = 5.0
PARENT_STRENGTH = 1.0
END = np.uint64(0x656E64)  # the token after a text's last word
BEGIN = np.uint64(0x626567696E)  # the context of a text's first word
# Contexts are told apart by this many bytes of a hash: some 20 of 100 million share a restaurant.
_ID_BYTES = 6
_OWNER_WORDS = 250_000
_OWNER_TOKENS = 2_000_000
_CHUNK_TOKENS = 1 << 20
_COUNTS = "owner int, words binary, runs binary, contexts binary, counts binary"
_MESSAGES = "owner int, sweep int, bucket int, asked boolean, contexts binary, numbers binary, sums array<long>"


@dataclass
class Totals:
    """What all owners know: the corpus' size, and per sweep the parent's customers and tables."""

    tokens: int
    vocabulary: int
    bits: int
    discounts: tuple[float, float] = (0.5, 0.5)
    parents: list[tuple[int, int]] = field(default_factory=list)


def _packed(numbers: np.ndarray, width: int = 8) -> bytes:
    """The low bytes of whole numbers, all first bytes first, so that small numbers compress well."""
    return numbers.astype("<u8").reshape(-1, 1).view(np.uint8)[:, :width].T.tobytes()


def _unpacked(packed: bytes, width: int = 8) -> np.ndarray:
    whole = np.zeros((len(packed) // width, 8), dtype=np.uint8)
    whole[:, :width] = np.frombuffer(packed, dtype=np.uint8).reshape(width, len(whole)).T
    return whole.view("<i8").ravel()


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and the offset of each text."""
    cut = lower_words(texts)
    return np.insert(cut.hashes, cut.text_offsets[1:], END), cut.text_offsets + np.arange(len(texts) + 1)


def _contexts(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each token the number of the context that the word before it in its text makes."""
    before = np.roll(tokens, 1)
    before[offsets[:-1]] = BEGIN
    return (mix(before) >> np.uint64(64 - 8 * _ID_BYTES)).astype(np.int64)


def _word_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[np.ndarray] = []

        def told() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate([*pending, np.zeros(0, np.uint64)]), return_counts=True)
            return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": n})

        for batch in batches:
            for rows in text_slices(batch.column(0), 2 << 20):
                pending.append(_tokens(rows)[0])
                if sum(map(len, pending)) > 2 * _CHUNK_TOKENS:
                    yield told()
                    pending = []
        yield told()

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_owner(words: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
    """Ranges of ascending word hashes that belong to one owner."""
    owners = (words >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(words), dtype=np.int64)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(owners)) + 1, [len(words)]]) if len(words) else [0]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(owners[a]), int(a), int(b)


def _grouped(words: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum counts by word and context; words come once, with how many contexts each has."""
    order = np.lexsort((contexts, words))
    words, contexts, counts = words[order], contexts[order], counts[order]
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1])
    at = np.flatnonzero(new)
    counts = np.add.reduceat(counts, at) if len(at) else counts
    distinct, runs = np.unique(words[at], return_counts=True)
    return distinct, runs, contexts[at], counts


def _restaurants(docs: DataFrame, bits: int) -> DataFrame:
    """The customers of all restaurants, one row per owner; pairs only in held-out texts count 0."""

    def row(owner: int, words: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        distinct, runs, contexts, counts = _grouped(words, contexts, counts)
        return pa.RecordBatch.from_pydict({
            "owner": pa.array([owner], pa.int32()), "words": [distinct.tobytes()],
            "runs": [runs.astype("<u4").tobytes()], "contexts": [_packed(contexts, _ID_BYTES)],
            "counts": [_packed(counts)]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple[np.ndarray, ...]] = []

        def told() -> Iterator[pa.RecordBatch]:
            words, contexts, counts = (np.concatenate(x) for x in zip(*pending, strict=True))
            order = np.argsort(words)
            words, contexts, counts = words[order], contexts[order], counts[order]
            for owner, a, b in _by_owner(words, bits):
                yield row(owner, words[a:b], contexts[a:b], counts[a:b])

        for batch in batches:
            at = 0
            for rows in text_slices(batch.column(0), 2 << 20):
                tokens, offsets = _tokens(rows)
                trained = ~batch.column(1).slice(at, len(rows)).to_numpy(zero_copy_only=False)
                at += len(rows)
                pending.append((tokens, _contexts(tokens, offsets), np.repeat(trained, np.diff(offsets)).astype(np.int64)))
                if sum(len(x[0]) for x in pending) > 2 * _CHUNK_TOKENS:
                    yield from told()
                    pending = []
        if pending:
            yield from told()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, size = None, [], 0

        def joined() -> tuple[np.ndarray, ...]:
            distinct, runs, contexts, counts = _grouped(*(np.concatenate(x) for x in zip(*parts, strict=True)))
            return np.repeat(distinct, runs), contexts, counts

        for batch in batches:
            for i in range(batch.num_rows):
                owner, *_ = found = _counts_row(batch, i)
                if owner != current and parts:
                    yield row(current, *joined())
                    parts, size = [], 0
                current = owner
                parts.append((np.repeat(found[1], found[2]), found[3], found[4]))
                size += len(found[3])
                if size > 8 * _CHUNK_TOKENS and len(parts) > 8:
                    parts = [joined()]
                    size = len(parts[0][0])
        if parts:
            yield row(current, *joined())

    return docs.select("text", "held_out").mapInArrow(count, _COUNTS).repartition(1 << bits, "owner") \
        .sortWithinPartitions("owner").mapInArrow(merge, _COUNTS)


def _counts_row(batch: pa.RecordBatch, i: int) -> tuple:
    owner, words, runs, contexts, counts = (batch.column(x)[i].as_py() for x in (
        "owner", "words", "runs", "contexts", "counts"))
    return owner, np.frombuffer(words, dtype=np.uint64), np.frombuffer(runs, dtype="<u4").astype(np.int64), \
        _unpacked(contexts, _ID_BYTES), _unpacked(counts)


def seat(customers: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish when its customers are seated one after the other.

    ``new`` is the weight of opening a table. The first 16 customers are seated singly, later
    ones in groups of an eighth of those seated, over which the odds hardly change.
    """
    tables = np.ones(len(customers), dtype=np.int64)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        group = np.minimum(max(1, seated // 8) if seated >= 16 else 1, customers[active] - seated)
        odds = new[active] / (new[active] + seated - discount * tables[active])
        tables[active] += rng.binomial(group, np.clip(odds, 0.0, 1.0))
        seated += max(1, seated // 8) if seated >= 16 else 1
        active = active[customers[active] > seated]
    return np.minimum(tables, customers)


@dataclass
class Repeats:
    """The pairs of an owner that occur more than once: only their tables are open to chance."""

    owner: int
    word: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray
    singles: np.ndarray  # per word, pairs that occur once

    @classmethod
    def of(cls, owner: int, runs: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> Repeats:
        word, many = np.repeat(np.arange(len(runs)), runs), counts > 1
        return cls(owner, word[many], contexts[many], counts[many], np.bincount(word[counts == 1], minlength=len(runs)))

    def seatings(self, known: list[np.ndarray], totals: Totals) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """After each sweep: tables per repeated pair, and per word the parent's customers and tables.

        ``known`` has for each earlier sweep the tables in the restaurant of each repeated pair.
        """
        rng = np.random.default_rng([20240229, self.owner])
        d, d0 = totals.discounts
        customers = self.singles + np.bincount(self.word, minlength=len(self.singles))
        parent_tables = np.minimum(customers, 1)
        for context_tables, parent in zip(known, totals.parents, strict=False):
            p = _parent_odds(customers, parent_tables, parent, totals)
            tables = seat(self.counts, (CONTEXT_STRENGTH + d * context_tables) * p[self.word], d, rng)
            customers = self.singles + np.bincount(self.word, weights=tables, minlength=len(self.singles)).astype(np.int64)
            new = (PARENT_STRENGTH + d0 * parent[1]) / (totals.vocabulary + 1)
            parent_tables = seat(customers, np.full(len(customers), new), d0, rng)
            yield tables, customers, parent_tables


def _parent_odds(customers: np.ndarray, tables: np.ndarray, parent: tuple[int, int], totals: Totals) -> np.ndarray:
    """How probable the parent makes each word."""
    d0 = totals.discounts[1]
    new = (PARENT_STRENGTH + d0 * parent[1]) / (totals.vocabulary + 1)
    return (customers - d0 * tables + new) / (PARENT_STRENGTH + parent[0])


def _messages(owner: int, sweep: int, contexts: np.ndarray, numbers: list[np.ndarray], bits: int,
              asked: bool = True) -> pa.RecordBatch:
    """Sums of some numbers per context, one row per bucket of contexts."""
    distinct, at = np.unique(contexts, return_inverse=True)
    sums = np.stack([np.bincount(at, weights=n, minlength=len(distinct)) for n in numbers])
    edges = np.searchsorted(distinct, np.arange((1 << bits) + 1) << (8 * _ID_BYTES - bits))
    return _told([(owner, sweep, bucket, asked, _packed(distinct[a:b], _ID_BYTES), _packed(sums[:, a:b]), None)
                  for bucket, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b])


def _told(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"owner": pa.int32(), "sweep": pa.int32(), "bucket": pa.int32(), "asked": pa.bool_(),
             "contexts": pa.binary(), "numbers": pa.binary(), "sums": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays(
        [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds.values())], names=list(kinds))


def _rows_by(name: str, batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows that follow each other with the same value."""
    rows = ({k: c[i].as_py() for k, c in zip(batch.schema.names, batch.columns, strict=True)}
            for batch in batches for i in range(batch.num_rows))
    for _, same in groupby(rows, key=lambda row: row[name]):
        yield list(same)


def _answers(messages: DataFrame, bits: int, last: bool = False) -> DataFrame:
    """The messages that ask, with the sums over all owners for their contexts.

    The ``last`` answers have the sums of every sweep, each in a row of its own after customers and pairs.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rows_by("bucket", batches):
            contexts = [_unpacked(r["contexts"], _ID_BYTES) for r in rows]
            distinct, at = np.unique(np.concatenate(contexts), return_inverse=True)
            places = np.split(at, np.cumsum([len(c) for c in contexts])[:-1])
            sums = np.zeros((SWEEPS + 2 if last else 1, len(distinct)), dtype=np.int64)
            for r, place in zip(rows, places, strict=True):
                numbers = _unpacked(r["numbers"]).reshape(-1, len(place))
                first = r["sweep"] + 1 if last and r["sweep"] else 0
                sums[first:first + len(numbers), place] += numbers
            yield _told([(r["owner"], r["sweep"], r["bucket"], True, None, _packed(sums[:, place]), None)
                         for r, place in zip(rows, places, strict=True) if r["asked"]])

    return messages.where("bucket >= 0").repartition(1 << bits, "bucket").sortWithinPartitions("bucket") \
        .mapInArrow(add, _MESSAGES)


def _joined(answers: list[bytes], height: int) -> np.ndarray:
    """Answers in order of their buckets as one table with a column per context."""
    return np.concatenate([np.zeros((height, 0), np.int64), *(_unpacked(x).reshape(height, -1) for x in answers)], axis=1)


def _discount(ones: float, twos: float) -> float:
    return min(0.95, max(0.05, ones / (ones + 2 * twos))) if ones else 0.5


def train(docs: DataFrame) -> tuple[DataFrame, DataFrame, Totals]:
    """Restaurants, the sums for their contexts, and totals of the texts of ``docs`` that are not ``held_out``.

    Pairs of words in held-out texts are among the restaurants' so that their contexts' sums are known.
    """
    words = _word_counts(docs.where(~F.col("held_out")))
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    bits = int(max(vocabulary // _OWNER_WORDS, tokens // _OWNER_TOKENS)).bit_length()
    restaurants = staged(_restaurants(docs, bits), "restaurants")
    totals = Totals(int(tokens), int(vocabulary), bits)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                owner, _, runs, contexts, counts = _counts_row(batch, i)
                repeats = Repeats.of(owner, runs, contexts, counts)
                often = np.isin(contexts, repeats.contexts)
                for asked in (True, False):
                    told = contexts[(counts > 0) & (often == asked)]
                    yield _messages(owner, 0, told, [np.ones(len(told))], bits, asked)
                per_word = np.bincount(repeats.word, minlength=len(runs))
                customers = repeats.singles + per_word
                yield _told([(owner, -1, -1, False, _packed(repeats.contexts, _ID_BYTES), _packed(np.concatenate(
                    [[len(runs)], per_word, repeats.singles, repeats.counts])), [int(x.sum()) for x in (
                        customers, customers > 0, counts == 1, counts == 2, customers == 1, customers == 2)])])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(totals.parents)
        for first, *answers in _rows_by("owner", batches):
            size, *numbers = np.split(_unpacked(first["numbers"]), [1])
            per_word, singles, counts = np.split(numbers[0], [size[0], 2 * size[0]])
            repeats = Repeats(first["owner"], np.repeat(np.arange(size[0]), per_word),
                              _unpacked(first["contexts"], _ID_BYTES), counts, singles)
            at = np.unique(repeats.contexts, return_inverse=True)[1]
            known = [_joined([a["numbers"] for a in answers if a["sweep"] == k], 1)[0][at] for k in range(n)]
            known[1:] = [known[0] + more for more in known[1:]]
            *_, (tables, customers, parent_tables) = repeats.seatings(known, totals)
            yield _messages(repeats.owner, n, repeats.contexts, [tables - 1], bits)
            yield _told([(repeats.owner, n, -1, False, None, None, [int(customers.sum()), int(parent_tables.sum())])])

    told = [staged(restaurants.mapInArrow(begin, _MESSAGES), "messages")]
    repeats = answers = told[0].where("sweep = -1")
    for _ in range(SWEEPS + 1):
        # One row per owner.
        sums = [sum(x) for x in zip(*(r.sums for r in told[-1].where("bucket = -1").select("sums").collect()), strict=True)]
        if not totals.parents:
            sums = sums or [0] * 6
            totals.discounts = (_discount(*sums[2:4]), _discount(*sums[4:]))
        totals.parents.append(tuple(sums[:2] or [0, 0]))
        if len(totals.parents) <= SWEEPS:
            answers = answers.unionByName(staged(_answers(told[-1], bits), "answers"))
            told.append(staged(answers.repartition(1 << bits, "owner").sortWithinPartitions("owner", "sweep", "bucket")
                               .mapInArrow(sweep, _MESSAGES), "messages"))

    def end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                owner, _, _, contexts, counts = _counts_row(batch, i)
                yield _messages(owner, 0, contexts, [counts, counts > 0], bits)

    asking = restaurants.mapInArrow(end, _MESSAGES)
    for messages in told[1:]:
        asking = asking.unionByName(messages.withColumn("asked", F.lit(False)))
    return restaurants, _answers(asking, bits, last=True).select("owner", "bucket", "numbers"), totals


@dataclass
class OwnedWords:
    """What an owner knows of its words and of every pair that they end."""

    words: np.ndarray
    known: np.ndarray
    contexts: np.ndarray
    keys: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, row: tuple, answers: list[bytes], totals: Totals) -> OwnedWords:
        owner, words, runs, contexts, counts = row
        word = np.repeat(np.arange(len(runs)), runs)
        distinct, at = np.unique(contexts, return_inverse=True)
        customers, pairs, *more = _joined(answers, SWEEPS + 2)
        context_tables = [pairs, *(pairs + m for m in more)]
        d, many = totals.discounts[0], counts > 1
        repeats, p = Repeats.of(owner, runs, contexts, counts), np.zeros(len(counts))
        tables = np.minimum(counts, 1)
        for k, (tables[many], *parent) in enumerate(repeats.seatings([t[at[many]] for t in context_tables[:-1]], totals), 1):
            odds = _parent_odds(*parent, totals.parents[k], totals)
            p += counts - d * tables + (CONTEXT_STRENGTH + d * context_tables[k])[at] * odds[word]
        return cls(words, np.bincount(word, weights=counts, minlength=len(words)), distinct, word << 32 | at,
                   np.log10(p / SWEEPS / (CONTEXT_STRENGTH + customers[at])))


def _text_entries(docs: DataFrame, totals: Totals) -> DataFrame:
    """Per chunk of texts and owner: words, their contexts, and the texts they are in."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for rows in text_slices(batch.column(2), 4 << 20):
                tokens, offsets = _tokens(rows)
                contexts = _contexts(tokens, offsets)
                text = np.repeat(np.arange(len(rows), dtype=np.uint32), np.diff(offsets))
                order = np.argsort(tokens)
                tokens, contexts, text = tokens[order], contexts[order], text[order]
                own = [(0, 0, 0)] if not len(tokens) else []
                for k, (owner, a, b) in enumerate([*own, *_by_owner(tokens, totals.bits)]):
                    distinct, runs = np.unique(tokens[a:b], return_counts=True)
                    first = k == 0  # the texts' own facts travel once
                    yield pa.RecordBatch.from_pydict({
                        "owner": pa.array([owner], pa.int32()), "words": [distinct.tobytes()],
                        "runs": [runs.astype("<u4").tobytes()], "contexts": [_packed(contexts[a:b], _ID_BYTES)],
                        "counts": pa.nulls(1, pa.binary()), "chunk": [chunk],
                        "texts": [text[a:b].astype("<u2" if len(rows) < 1 << 16 else "<u4").tobytes()],
                        "doc_ids": pa.array([batch.column(0).slice(at, len(rows)).to_pylist() if first else None],
                                            pa.list_(pa.int64())),
                        "held_out": pa.array([batch.column(1).slice(at, len(rows)).to_pylist() if first else None],
                                             pa.list_(pa.bool_())),
                        "n_texts": pa.array([len(rows)], pa.int32())})
                at += len(rows)
                chunk += 1

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        entries, f"{_COUNTS}, chunk long, texts binary, doc_ids array<long>, held_out array<boolean>, n_texts int")


def _owned_scores(rows: DataFrame, totals: Totals) -> DataFrame:
    """Each owner's part of the texts' scores; its restaurants' row and their sums come before the texts' rows."""
    schema = ("chunk long, n_texts int, doc_ids array<long>, held_out array<boolean>, texts binary, "
              "n_tokens binary, n_known binary, base binary, score binary")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, row, answers, owned = None, None, [], None
        for batch in batches:
            for i in range(batch.num_rows):
                owner = batch.column("owner")[i].as_py()
                if owner != current:
                    current, answers, owned = owner, [], None
                if batch.column("counts")[i].is_valid:
                    row = _counts_row(batch, i)
                    continue
                if batch.column("numbers")[i].is_valid:
                    answers.append(batch.column("numbers")[i].as_py())
                    continue
                if owned is None:
                    owned = OwnedWords.of(row, answers, totals)
                    row, answers = None, []
                asked = np.frombuffer(batch.column("words")[i].as_py(), dtype=np.uint64)
                runs = np.frombuffer(batch.column("runs")[i].as_py(), dtype="<u4")
                contexts = _unpacked(batch.column("contexts")[i].as_py(), _ID_BYTES)
                n_texts = batch.column("n_texts")[i].as_py()
                text = np.frombuffer(batch.column("texts")[i].as_py(), dtype="<u2" if n_texts < 1 << 16 else "<u4")
                # Every pair of words in the texts is among the restaurants'.
                at = np.repeat(np.searchsorted(owned.words, asked), runs)
                count = owned.known[at]
                p = owned.scores[np.searchsorted(owned.keys, at << 32 | np.searchsorted(owned.contexts, contexts))]
                plain = np.log10((count + 0.5) / (totals.tokens + 0.5 * (totals.vocabulary + 1)))
                present, back = np.unique(text, return_inverse=True)
                sums = [np.bincount(back, weights=x, minlength=len(present)) for x in (
                    np.ones(len(text)), count > 0, plain, p)]
                yield pa.RecordBatch.from_pydict({
                    "chunk": batch.column("chunk").slice(i, 1), "n_texts": batch.column("n_texts").slice(i, 1),
                    "doc_ids": batch.column("doc_ids").slice(i, 1), "held_out": batch.column("held_out").slice(i, 1),
                    "texts": [present.astype("<u4").tobytes()], "n_tokens": [sums[0].astype("<u4").tobytes()],
                    "n_known": [sums[1].astype("<u4").tobytes()], "base": [sums[2].tobytes()], "score": [sums[3].tobytes()]})

    return rows.repartition(1 << totals.bits, "owner").sortWithinPartitions("owner", F.col("chunk").isNotNull(), "bucket") \
        .mapInArrow(score, schema)


def _joined_scores(parts: DataFrame) -> DataFrame:
    kinds = {"n_tokens": "<u4", "n_known": "<u4", "base": "<f8", "score": "<f8"}

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()), "held_out": pa.array(held_out, pa.bool_()),
                "n_tokens": sums["n_tokens"].astype(np.int64), "n_known": sums["n_known"].astype(np.int64),
                "base_score": sums["base"], "score": sums["score"]})

        current, sums, doc_ids, held_out = None, {}, [], []
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if row["chunk"] != current:
                    if sums:
                        yield told()
                    current, sums = row["chunk"], {k: np.zeros(row["n_texts"]) for k in kinds}
                if row["doc_ids"] is not None:
                    doc_ids, held_out = row["doc_ids"], row["held_out"]
                at = np.frombuffer(row["texts"], dtype="<u4")
                for k, kind in kinds.items():
                    sums[k][at] += np.frombuffer(row[k], dtype=kind)
        if sums:
            yield told()

    return parts.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(
        join, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows that are not ``held_out`` and score every row.

    Words are split at ASCII white space, A-Z and a-z alike, and an end token closes each text; a
    null text counts as empty. ``score`` is the log10 probability of the text, and ``base_score`` the
    sum of log10((c + 0.5) / (N + 0.5 * (V + 1))) with a token's count c, all N and the V distinct
    training tokens; ``n_known`` tokens occur in training. ``perplexity`` is that of the
    model per token. Rows that repeat are scored each; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).cast("string").alias("text"))
    restaurants, sums, totals = train(rows)
    asked = _text_entries(rows, totals).unionByName(restaurants, allowMissingColumns=True)
    parts = _owned_scores(asked.unionByName(sums, allowMissingColumns=True), totals)
    return _joined_scores(parts).withColumn("train_tokens", F.lit(totals.tokens).cast("long")) \
        .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
