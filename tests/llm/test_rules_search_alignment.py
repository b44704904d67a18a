"""Quality rules, ranked search and token alignment against direct computations on made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from amicus.llm import queries
from amicus.llm.encoding import tokenizer_path
from amicus.llm.lexical_search import best_scores, search_documents
from amicus.llm.quality_rules import RULES, STATISTICS, Rule, check_quality, cheapest_first, ordered_rules, passes
from amicus.llm.token_alignment import align_tokens

SCHEMA = "doc_id long, text string, row long, kept boolean, term string, pair int"
LANGUAGES = ["the", "of", "It's", "é", "日本語", "straße", "👍🏽", "x<y", "a_b", "3.14", "<|endoftext|>", "<s>", "naïve"]


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)] + LANGUAGES
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([2, 9, 40, 150]))) for _ in range(50)]
    run = " ".join(f"r{i}" for i in range(30))
    long = "\n".join(rng.choices(vocabulary, k=5000)) + "q" * 5000
    return [*texts, *texts[:5], f"{run} {run}", "a a a a a a a a a a a", "one line here\n" * 9, "THIS IS SHOUTED AT YOU " * 2,
            None, "", " ", "\n\t ", "x", "  two  blanks ", "a\r\nb;\r\n", "a\xa0 b", "a▁b ▁c", "\x00z", "#" * 40 + " x" * 20, long]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 7, None, "t", 1) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_and_base_rules_match_direct_counts(docs, texts, empty):
    got = {r["doc_id"]: r for r in check_quality(docs).collect()}
    assert len(got) == len(texts)
    for doc_id, text in texts.items():
        expected = statistics(text)
        assert tuple(got[doc_id][x] for x in STATISTICS) == expected
        assert got[doc_id]["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (got[doc_id]["kept"] and got[doc_id]["base_failed"])
    assert check_quality(empty).count() == 0


def test_each_rule_rejects_its_kind_and_no_ordinary_text():
    bad = ["one# two* three four", "SHOUTING all THE DAY LONG", "no! never! not now", "12 34 56 78 9a",
           "same words\n" * 4 + "other", "Lorem Ipsum dolor sit amet"]
    plain = ["It was a fine day, and they walked on.", "Es war ein schöner Tag für alle.", "今日は良い天気です。散歩に行きました。", "", None]
    for rule, text in zip(RULES, bad, strict=True):
        assert rule.rejects(pa.array([text, *plain])).tolist() == [True] + [False] * len(plain), rule.name


def test_order_of_rules_changes_cost_and_not_verdicts(docs, texts):
    column = pa.array(list(texts.values()))
    expected = passes(column, RULES)
    assert (passes(column, RULES[::-1]) == expected).all()
    assert (expected == ~np.any([r.rejects(column) for r in RULES], axis=0)).all()
    assert sorted(r.name for r in ordered_rules(docs)) == sorted(r.name for r in RULES)


def test_rules_are_ordered_by_what_earlier_ones_leave():
    rules = tuple(Rule(x, lambda t: np.zeros(len(t), bool)) for x in "abc")
    # a rejects 90 texts, b 80 of the same and c 20 others, at equal cost.
    order = cheapest_first(rules, {0: 1.0, 1: 1.0, 2: 1.0}, {0b011: 80, 0b001: 10, 0b100: 20, 0: 50})
    assert [r.name for r in order] == ["a", "c", "b"]
    assert cheapest_first(rules, {0: 100.0, 1: 1.0, 2: 1.0}, {0b011: 80, 0b001: 10, 0b100: 20})[0].name == "b"


def test_a_rejected_text_is_not_shown_to_later_rules():
    seen = []
    rules = (Rule("short", lambda t: np.array([len(x.as_py()) < 3 for x in t])),
             Rule("watching", lambda t: seen.extend(t.to_pylist()) or np.zeros(len(t), bool)))
    assert passes(pa.array(["a", "long", "b", "text"]), rules).tolist() == [False, True, False, True]
    assert seen == ["long", "text"]


def terms_of(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def ranked(texts: dict, items: dict, k: int) -> list[tuple]:
    found = {i: collections.Counter(terms_of(t)) for i, t in texts.items()}
    n_docs, n_terms = sum(1 for c in found.values() if c), sum(c.total() for c in found.values())
    df = collections.Counter(t for c in found.values() for t in c)
    result = []
    for item, text in items.items():
        scores = {}
        for doc, c in found.items():
            m = 100 - 25 + (25 * c.total() * n_docs) // n_terms
            scores[doc] = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                              * ((1_000_000_000 * c[t]) // (1000 * c[t] + 12 * m)) for t in terms_of(text) if c[t])
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        result += [(item, r, d, -s) for r, (s, d) in enumerate(best, 1)]
    return result


def test_search_matches_scoring_every_document(spark, docs, texts, empty):
    items = {0: "w1 w2 W3 the", 1: texts[0], 2: "nothing-known zzz", 3: "", 4: None, 5: "w7 w7 w7 é 日本語", 6: texts[20], 7: "r3"}
    asked = spark.createDataFrame([(i, t) for i, t in items.items()] * 2, "item_id long, text string")
    for k in (1, 5, 200):
        got = sorted(tuple(r) for r in search_documents(docs, asked, k=k).collect())
        assert got == ranked(texts, items, k)
    assert search_documents(empty, asked).count() == search_documents(docs, asked.limit(0)).count() == 0


def test_documents_found_too_late_get_no_score_but_cannot_win():
    rng = np.random.default_rng(3)
    for _ in range(200):
        places = [(np.sort(rng.choice(60, size=rng.integers(1, 50), replace=False)), None) for _ in range(6)]
        places = [(d, rng.integers(0, 1000 // (i * i + 1) + 2, len(d))) for i, (d, _) in enumerate(places)]
        whole = np.zeros(60, dtype=np.int64)
        for d, gains in places:
            whole[d] += gains
        got, k = best_scores(places, 60, 3), 3
        best = np.lexsort((np.arange(60), -whole))[:k]
        best = best[whole[best] > 0]
        assert (np.lexsort((np.arange(60), -got))[:len(best)] == best).all() and (got[best] == whole[best]).all()


def direct_alignment(texts: dict) -> tuple[dict, collections.Counter]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders
    a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(plain)))}
    assert decoders.ByteLevel().decode(["Ġa"]) == " a" and letters["Ġ"] == 0x20
    result, held = {}, collections.Counter()
    for doc, text in texts.items():
        ids_a, ids_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            result[doc] = (0, 0, [])
            continue
        ends = [np.cumsum([len(x) for x in part]).tolist() for part in (bytes_a, bytes_b)]
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            p, q = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
            groups.append((ids_a[i:p], ids_b[j:q]))
            i, j = p, q
        result[doc] = (len(ids_a), len(ids_b), groups)
        held.update({(x, y) for g, h in groups for x in g for y in h})
    return result, held


def test_alignment_matches_whole_text_computation(docs, texts, empty):
    expected, held = direct_alignment(texts)
    most = collections.Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    aligned, pairs = align_tokens(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    got = {r["doc_id"]: r for r in aligned.collect()}
    assert len(got) == len(texts) and expected[list(texts.values()).index("a▁b ▁c")] == (0, 0, [])
    for doc, (n_a, n_b, groups) in expected.items():
        links = [(x, y) for g, h in groups for x in g for y in h]
        names = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups)
        assert got[doc].asDict() == {
            "doc_id": doc, "n_a": n_a, "n_b": n_b, "n_groups": len(groups), "n_links": len(links),
            "n_best": sum(held[x] == most[x[0]] for x in links), "count_sum": sum(held[x] for x in links),
            "groups_sha256": hashlib.sha256(names.encode()).hexdigest() if groups else ""}
    assert {(r["token_a"], r["token_b"]): r["documents"] for r in pairs.collect()} == held
    assert align_tokens(empty, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))[0].count() == 0


def test_named_queries_cover_whole_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    table = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    verdicts = queries.rule_verdicts(spark, folder).collect()
    assert {r["doc_id"]: tuple(r[x] for x in STATISTICS) for r in verdicts} == {i: statistics(t) for i, t in table.items()}
    items = {r["item_id"]: r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    assert sorted(tuple(r) for r in queries.benchmark_matches(spark, folder).collect()) == sorted(ranked(table, items, 20))
    assert {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"]) for r in queries.token_correspondence(spark, folder).collect()} \
        == {i: (a, b, len(g)) for i, (a, b, g) in direct_alignment(table)[0].items()}
