"""Quality rules for texts, tried in the order that rejects most for the least work.

A text stays when no rule rejects it, so the order never changes what stays, only the cost. It comes
from a sample: every rule runs on the first rows of each partition, and the next rule is always
the one that rejects most of what the rules before it left, for each second it takes. A text
that one rule rejects is not shown to the next.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.llm.words import Words, lines, mix, text_bytes, text_slices, words

WINDOW_WORDS = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A name and a function from a column of texts to whether each is rejected."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


def _bytes_of(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode("ascii"))] = True
    return table


_UPPER = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = _bytes_of("abcdefghijklmnopqrstuvwxyz")
_SPACE = _bytes_of(" \t\n\v\f\r")
_SYMBOLS = _bytes_of("#*$%&|<>")
_FOREIGN = np.arange(256) >= 0x80
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # the first byte of a character


def _count(texts: pa.Array, wanted: np.ndarray) -> np.ndarray:
    """How many of each text's bytes are among the wanted ones."""
    data, offsets = text_bytes(texts)
    return np.diff(np.concatenate([[0], np.cumsum(wanted[data], dtype=np.int64)])[offsets])


def _n_words(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = ~space[first]
    return np.diff(np.concatenate([[0], np.cumsum(begins, dtype=np.int64)])[offsets])


def _within_texts(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are only equal within one text."""
    return mix(hashes + (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    found = lines(texts)
    printed = np.concatenate([[0], np.cumsum(~_SPACE[found.data], dtype=np.int64)])
    text = np.repeat(np.arange(len(texts)), found.counts())
    full = printed[found.ends] > printed[found.starts]
    text = text[full]
    _, first = np.unique(_within_texts(found.hashes[full], text), return_index=True)
    return np.bincount(text, minlength=len(texts)) - np.bincount(text[first], minlength=len(texts))


def _repeated_words(found: Words) -> np.ndarray:
    """Words of each text that lie in a run of ``WINDOW_WORDS`` words that the text holds twice or more."""
    n, text = len(found.hashes), np.repeat(np.arange(len(found.text_offsets) - 1), found.counts())
    windows = n - WINDOW_WORDS + 1
    if windows <= 0:
        return np.zeros(len(found.text_offsets) - 1, dtype=np.int64)
    joined = np.zeros(windows, dtype=np.uint64)
    for i in range(WINDOW_WORDS):
        joined = mix(joined + found.hashes[i:i + windows])
    start = np.flatnonzero(text[:windows] == text[WINDOW_WORDS - 1:])
    _, back, times = np.unique(_within_texts(joined[start], text[start]), return_inverse=True, return_counts=True)
    start = start[times[back] > 1]
    depth = np.bincount(start, minlength=n + 1) - np.bincount(start + WINDOW_WORDS, minlength=n + 1)
    covered = np.cumsum(depth[:n]) > 0
    return np.bincount(text[covered], minlength=len(found.text_offsets) - 1)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``STATISTICS`` of each text; null counts as a text without words."""
    found = words(texts)
    return {"n_words": found.counts(), "word_chars": _count(texts, _CHARACTER & ~_SPACE),
            "n_symbols": _count(texts, _SYMBOLS), "n_dup_lines": _repeated_lines(texts),
            "n_repeat_words": _repeated_words(found)}


def fails_base(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    """Fewer than 10 words, or more than a fifth of the words in repeated runs."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def _placeholder(texts: pa.Array) -> np.ndarray:
    found = pc.match_substring(texts.cast(pa.large_string()).fill_null(""), "lorem ipsum", ignore_case=True)
    return found.to_numpy(zero_copy_only=False)


RULES = (
    Rule("symbols at more than a tenth of the words", lambda x: 10 * _count(x, _SYMBOLS) > _n_words(x)),
    Rule("more capitals than small letters", lambda x: _count(x, _UPPER) > _count(x, _LOWER) + _count(x, _FOREIGN)),
    Rule("exclamation marks at more than a fifth of the words", lambda x: 5 * _count(x, _bytes_of("!")) > _n_words(x)),
    Rule("letters are less than half of the characters",
         lambda x: 2 * _count(x, _UPPER | _LOWER | _FOREIGN) < _count(x, ~_SPACE)),
    Rule("more than half of the lines repeat", lambda x: 2 * _repeated_lines(x) > lines(x).counts()),
    Rule("placeholder text", _placeholder),
)


def passes(texts: pa.Array, rules: tuple[Rule, ...]) -> np.ndarray:
    """Whether each text passes all rules; a rule only sees what those before it left."""
    kept, left = np.zeros(len(texts), dtype=bool), np.arange(len(texts))
    for rule in rules:
        if not len(left):
            break
        rejected = rule.rejects(texts)
        if rejected.any():
            left, texts = left[~rejected], texts.filter(pa.array(~rejected))
    kept[left] = True
    return kept


def cheapest_first(rules: tuple[Rule, ...], seconds: dict[int, float], outcomes: dict[int, int]) -> tuple[Rule, ...]:
    """Order rules by rejections per second among what earlier rules leave.

    ``outcomes`` counts the sampled texts by which rules reject them, bit i standing for rule i.
    """
    order, open_rules, left = [], list(range(len(rules))), dict(outcomes)
    while open_rules:
        def value(i: int) -> float:
            return sum(n for found, n in left.items() if found >> i & 1) / max(seconds.get(i, 0.0), 1e-9)

        best = max(open_rules, key=lambda i: (value(i), -seconds.get(i, 0.0), -i))
        order.append(rules[best])
        open_rules.remove(best)
        left = {found: n for found, n in left.items() if not found >> best & 1}
    return tuple(order)


def ordered_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                  rows_per_partition: int = 200) -> tuple[Rule, ...]:
    """The rules in the order that a sample of the documents suggests.

    The sample is the first ``rows_per_partition`` rows of every partition; no more of it is read
    than the batch that holds them.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sample = batch.column(0)[:rows_per_partition]
            if not len(sample):
                continue
            found, seconds = np.zeros(len(sample), dtype=np.int64), []
            for i, rule in enumerate(rules):
                begun = time.process_time()
                found |= rule.rejects(sample).astype(np.int64) << i
                seconds.append(time.process_time() - begun)
            outcomes, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "cost": [True] * len(rules) + [False] * len(n), "key": [*range(len(rules)), *outcomes.tolist()],
                "amount": [*seconds, *n.astype(float).tolist()]})
            return

    # At most one row for each rule and each combination of rules that reject a text together.
    rows = docs.select(F.col(text).cast("string")).mapInArrow(measure, "cost boolean, key long, amount double") \
        .groupBy("cost", "key").agg(F.sum("amount").alias("amount")).collect()
    return cheapest_first(rules, {r["key"]: r["amount"] for r in rows if r["cost"]},
                          {r["key"]: int(r["amount"]) for r in rows if not r["cost"]})


def check_quality(docs: DataFrame, rules: tuple[Rule, ...] | None = None, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``doc_id``, the ``STATISTICS`` of its text, ``base_failed`` and ``kept`` for every row.

    ``base_failed`` marks texts with too few or too many repeated words; of the others, ``kept`` marks
    those that no rule rejects. Without ``rules``, ``RULES`` are put in order by a sample first. Null
    and empty texts have no words and fail. Rows that repeat are judged each, and other columns are
    ignored. Equal lines and runs of words are told by 64-bit hashes.
    """
    rules = ordered_rules(docs, text=text) if rules is None else rules

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in text_slices(batch.column(1)):
                found = text_statistics(part)
                failed = fails_base(found["n_words"], found["n_repeat_words"])
                kept = ~failed
                kept[kept] = passes(part.filter(pa.array(kept)), rules)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[done:done + len(part)], *(pa.array(found[x], pa.int64()) for x in STATISTICS),
                     pa.array(failed), pa.array(kept)], names=["doc_id", *STATISTICS, "base_failed", "kept"])
                done += len(part)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(judge, f"doc_id {dict(rows.dtypes)['doc_id']}, " + "".join(f"{x} long, " for x in STATISTICS)
                           + "base_failed boolean, kept boolean")
