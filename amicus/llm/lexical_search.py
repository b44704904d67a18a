"""Ranked search for words: the best documents for each of many queries, one term at a time.

Documents are indexed in blocks; each block lists, for every term that some query holds, the documents
with it. A query works through its terms from the rarest to the commonest and adds up scores. Once
the terms still to come cannot lift a new document to the k-th best partial score of the block, only
documents that already have a score go on, and theirs are completed exactly. The blocks' best
documents are then ranked together. Scores are whole numbers, so results are exact.

Term weights and lengths are those of the Okapi BM25 family: a term counts by how few documents hold it,
repeats count less and less, and long documents need more of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.llm.storage import staged
from amicus.llm.words import search_terms, text_slices
from amicus.operators.ranking import rank_within

BLOCK_BYTES = 16 << 20
QUERIES_PER_BLOCK = 1024
_FILTER_BITS = 20
_NO_ID = np.iinfo(np.int64).min


def _term_counts(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms; and text, term and count of each different term in it.

    With ``known``, terms whose lowest bits it does not mark are left out of the latter three.
    """
    found = search_terms(texts)
    text, terms = np.repeat(np.arange(len(texts)), found.counts()), found.hashes.view(np.int64)
    if known is not None:
        wanted = known[terms & (len(known) - 1)]
        text, terms = text[wanted], terms[wanted]
    order = np.lexsort((text, terms))
    text, terms = text[order], terms[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (terms[1:] != terms[:-1])])[:len(text)])
    return found.counts(), text[first], terms[first], np.diff(np.append(first, len(text)))


def query_terms(queries: DataFrame, item_id: str, text: str) -> DataFrame:
    """``item_id``, ``term`` and ``times`` of every term of the queries; queries that repeat count once."""
    items = queries.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).cast("string").alias("text")).distinct()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, item, terms, times = _term_counts(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(item)), pa.array(terms), pa.array(times)],
                                             names=["item_id", "term", "times"])

    return items.mapInArrow(split, "item_id long, term long, times long") \
        .groupBy("item_id", "term").agg(F.max("times").alias("times"))


def _index(docs: DataFrame, terms: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Blocks of documents, each with the places of the queries' terms in order of term and document.

    Terms are told apart by a table of fixed size, marked at the lowest bits of each query term's hash.
    A few others that share these bits come along, which changes nothing.
    """
    known = np.zeros(1 << _FILTER_BITS, dtype=bool)
    low = F.col("term").bitwiseAND(F.lit(len(known) - 1))
    known[terms.select(low.alias("low")).distinct().toArrow().column(0).to_numpy()] = True
    packed = np.packbits(known)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(packed).astype(bool)
        for batch in batches:
            done = 0
            for part in text_slices(batch.column(1), BLOCK_BYTES):
                sizes, doc, term, times = _term_counts(part, marked)
                ids = batch.column(0)[done:done + len(part)].fill_null(int(_NO_ID)).to_numpy()
                done += len(part)
                yield pa.RecordBatch.from_pydict({
                    "documents": [int((sizes > 0).sum())], "words": [int(sizes.sum())],
                    "doc_id": [ids.astype("<i8").tobytes()], "size": [sizes.astype("<i8").tobytes()],
                    "term": [term.astype("<i8").tobytes()], "doc": [doc.astype("<i4").tobytes()],
                    "times": [times.astype("<i4").tobytes()]})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(block, "documents long, words long, doc_id binary, size binary, term binary, doc binary, "
                                  "times binary")


def _document_counts(index: DataFrame) -> DataFrame:
    """``term`` and how many documents hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                terms, n = np.unique(np.frombuffer(data.as_buffer(), dtype="<i8"), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n)], names=["term", "n"])

    return index.select("term").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("df"))


def _query_blocks(weighted: DataFrame, queries: int) -> DataFrame:
    """Queries packed together, each with its terms from the rarest to the commonest."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERIES_PER_BLOCK):
                part = batch.slice(at, QUERIES_PER_BLOCK)
                terms = part.column(1).flatten()
                yield pa.RecordBatch.from_pydict({
                    "item_id": [part.column(0).fill_null(int(_NO_ID)).to_numpy().astype("<i8").tobytes()],
                    "ends": [np.cumsum(part.column(1).value_lengths().to_numpy()).astype("<i8").tobytes()],
                    "query_term": [terms.field(1).to_numpy().astype("<i8").tobytes()],
                    "weight": [terms.field(2).to_numpy().astype("<i8").tobytes()]})

    # A query's terms are no more than its text holds.
    rows = weighted.groupBy("item_id").agg(F.array_sort(F.collect_list(F.struct("df", "term", "weight"))).alias("terms"))
    return rows.repartition(max(1, -(-queries // QUERIES_PER_BLOCK))).mapInArrow(
        pack, "item_id binary, ends binary, query_term binary, weight binary")


def best_scores(places: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int) -> np.ndarray:
    """Scores of a block's documents for one query; right for every one that is among the k best.

    ``places`` holds, for each term in turn, the documents with it and what it adds to their scores.
    """
    scores, new = np.zeros(documents, dtype=np.int64), True
    to_come = np.cumsum([gains.max() for _, gains in places][::-1])[::-1].tolist() + [0]
    for (docs, gains), rest in zip(places, to_come[1:], strict=True):
        if not new:
            known = scores[docs] > 0
            docs, gains = docs[known], gains[known]
        scores[docs] += gains
        if new and documents > k:
            # An equal score can still win by its id.
            new = rest >= max(np.partition(scores, documents - k)[documents - k], 1)
    return scores


def _search(pairs: DataFrame, documents: int, words: int, k: int) -> DataFrame:

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: np.frombuffer(batch.column(name)[i].as_buffer(), dtype="<i4" if name in ("doc", "times") else "<i8")
                       for name in batch.schema.names}
                length = 100 - 25 + 25 * row["size"] * documents // words
                times = row["times"].astype(np.int64)
                gains = 1_000_000_000 * times // (1000 * times + 12 * length[row["doc"]])
                starts, stops = (np.searchsorted(row["term"], row["query_term"], side=x) for x in ("left", "right"))
                begin = 0
                for item, end in zip(row["item_id"].tolist(), row["ends"].tolist(), strict=True):
                    places = [(row["doc"][starts[t]:stops[t]], row["weight"][t] * gains[starts[t]:stops[t]])
                              for t in range(begin, end) if starts[t] < stops[t]]
                    begin = end
                    scores = best_scores(places, len(length), k)
                    found = np.flatnonzero(scores)
                    best = found[np.lexsort((row["doc_id"][found], -scores[found]))[:k]]
                    yield pa.RecordBatch.from_pydict({
                        "item_id": np.full(len(best), item), "doc_id": row["doc_id"][best], "score": scores[best]})

    return pairs.mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the k best documents of each query.

    Documents that share no term with a query are never returned; equal scores go to the smaller id. Null
    and empty texts hold no terms. Rows that repeat a document compete each. A query that repeats counts
    once; the terms of different queries with one id are taken together, each as often as in the query
    that holds it most. A missing id counts as the smallest. Other columns are ignored.
    """
    terms = staged(query_terms(queries, item_id, query_text), "query-terms")
    index = staged(_index(docs, terms, doc_id, text), "term-index")
    documents, words = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1))) * F.col("times")
    weighted = terms.join(_document_counts(index), "term").select("item_id", "term", "df", weight.alias("weight"))
    packed = staged(_query_blocks(weighted, terms.agg(F.count_distinct("item_id")).first()[0]), "query-blocks")
    pairs = index.drop("documents", "words").crossJoin(packed)  # blocks of documents and queries, not rows
    ranked = rank_within(_search(pairs, documents, max(words, 1), k), ["item_id"], [F.desc("score"), F.asc("doc_id")], k)
    known = [F.nullif(F.col(x), F.lit(int(_NO_ID))).alias(x) for x in ("item_id", "doc_id")]
    return ranked.select(known[0], F.col("rank").cast("int").alias("rank"), known[1], "score")
