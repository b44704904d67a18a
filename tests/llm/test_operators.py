"""Each training-data operator against a direct computation on small rows made up for the test."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from amicus.llm import language_model
from amicus.llm.chat import render_conversations
from amicus.llm.encoding import PieceEncoder, tokenizer_path
from amicus.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from amicus.llm.mixing import mix_sources, poisson_cdf, source_rates
from amicus.llm.packing import fewest_bins, pack, token_pieces
from amicus.llm.quality import fit_quality, score_quality
from amicus.llm.similarity_join import drop_similar_documents, similar_documents
from amicus.llm.token_counts import count_tokens
from amicus.llm.token_files import read_documents, seek_table, write_token_files
from amicus.llm.topk import top_k

SPACE = r"[\x20\x09-\x0D]+"
# The columns that operators use inside clash with these on purpose.
SCHEMA = "doc_id long, text string, source string, score double, node long, copies int"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["The", "it's", "é", "日本", "x!", "<|endoftext|>"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 30, 120]))) for _ in range(60)]
    long = "\n".join(rng.choices(words, k=6000)) + "q" * 3000 + " end"
    near = texts[3].split() * 3 + [f"n{i}" for i in range(80)]
    versions = [" ".join([*near[:i * 7], "changed", *near[i * 7:]]) for i in range(1, 6)]
    odd = [None, "", " ", "\n\t", "a", "a\xa0\n b", "A  b", "a b", "a\tb ", long]
    return list(enumerate([*texts, *texts[:7], *versions, *odd]))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, None, i, 1) for i, t in texts], SCHEMA) \
        .repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_match_grouping_by_text(docs, texts, empty):
    groups = collections.defaultdict(list)
    for i, t in texts:
        groups[re.sub(SPACE, " ", t or "")].append(i)
    want = sorted((i, min(m), len(m), i == min(m), hashlib.sha256(t.encode()).hexdigest())
                  for t, m in groups.items() for i in m)
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == want
    # Short keys collide and small buckets split.
    split = exact_duplicates(docs, bucket_bytes=2000, first_bits=0, memory_bytes=3000, key_bits=4)
    assert sorted(map(tuple, split.collect())) == want
    assert drop_exact_duplicates(docs).count() == len(groups)
    assert exact_duplicates(empty).count() == 0


def test_similar_documents_match_all_pairs(docs, texts, empty):
    sets = {}
    for i, t in texts:
        w = [x for x in re.split(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if x]
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    want = sorted((i, len(sets[i]), root[i]) for i in sets)
    assert sorted(map(tuple, similar_documents(docs, 4, 85).collect())) == want
    assert sorted(map(tuple, similar_documents(docs, 4, 85, cell_nodes=2).collect())) == want
    assert drop_similar_documents(docs, 4, 85).count() == len({r for _, _, r in want})
    assert similar_documents(empty).count() == 0


def test_token_counts_and_files_match_the_library(spark, docs, texts, empty, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    library = PieceEncoder(path)
    ids = {i: library.library_ids(t or "").tolist() for i, t in texts}
    got = count_tokens(docs, path, chunk_bytes=900, overlap_bytes=8).collect()
    assert sorted(map(tuple, got)) == [(i, len((t or "").encode()), len(ids[i])) for i, t in texts]
    twice = count_tokens(docs.unionByName(docs), path, chunk_bytes=900, overlap_bytes=8)
    assert twice.count() == 2 * len(texts)
    write_token_files(docs, f"{scratch}/files", path, end_id=7)
    frames = seek_table(spark, f"{scratch}/files")
    start = 0
    for row, (i, _) in zip(sorted(read_documents(frames).collect()), texts, strict=True):
        data = b"".join(x.to_bytes(4, "little") for x in [*ids[i], 7])
        assert (row.doc_id, row.start, bytes(row.ids)) == (i, start, data)
        start += len(ids[i]) + 1
    assert [r.doc_id for r in read_documents(frames.where("doc_id = 9")).collect()] == [9]
    write_token_files(empty, f"{scratch}/none", path, end_id=7)
    assert seek_table(spark, f"{scratch}/none").count() == count_tokens(empty, path).count() == 0


def test_packing_fills_sequences_without_gaps(docs, texts, empty):
    path = tokenizer_path("word_bpe_49k.json")
    library = PieceEncoder(path)
    for partition_rows in (50_000, 20):
        packed = pack(token_pieces(docs, path, 1, 512), 512, partition_rows).collect()
        sequences, pieces = collections.defaultdict(list), collections.defaultdict(dict)
        for r in packed:
            sequences[r.sequence_id].append((r.offset, r.length))
            pieces[r.doc_id][r.start] = (r.length, r.ids_crc32)
        for placed in sequences.values():
            at = 0
            for offset, length in sorted(placed):
                assert offset == at
                at += length
            assert at <= 512
        for i, t in texts:
            data = library.library_ids(t or "").tobytes() + b"\1\0\0\0"
            assert pieces[i] == {k // 4: (len(data[k:k + 2048]) // 4, zlib.crc32(data[k:k + 2048]))
                                 for k in range(0, len(data), 2048)}
        assert len(sequences) <= math.ceil(sum(r.length for r in packed) / 512) + 2
    assert pack(token_pieces(empty, path, 1, 512), 512).count() == 0


def test_lower_bound_counts_items_that_cannot_share_a_bin():
    import numpy as np
    assert fewest_bins(np.array([6, 6, 6, 2]), 10) == 3
    assert fewest_bins(np.array([5, 5, 5]), 10) == 2


def test_mixture_follows_rates(docs, empty):
    assert abs(sum(1 - p for p in poisson_cdf(3.5)) - 3.5) < 1e-9
    rates = source_rates(docs, {"s0": 1.0, None: 1.0})
    assert {r.source: r.rate > 0 for r in rates.collect()} == {"s0": True, "s1": False, "s2": False, None: True}
    many = docs.limit(0).sparkSession.range(20000).selectExpr("id as doc_id", "'t' as text", "'s0' as source")
    even = mix_sources(many, source_rates(many, total=2.5), copy="copy")
    assert abs(even.count() / 20000 - 2.5) < 0.06
    assert even.select("doc_id", "copy").distinct().count() == even.count()
    assert mix_sources(docs, rates).columns == docs.columns
    assert mix_sources(empty, source_rates(empty)).count() == 0


def test_language_model_beats_word_counts_on_new_texts(spark, empty, monkeypatch):
    rng = random.Random(2)
    languages = [[f"{x}{i}" for i in range(20)] for x in "ab"]
    rows = [(i, " ".join(rng.choices(languages[i % 2], k=40))) for i in range(300)] + [(300, None), (301, "Never seen")]
    monkeypatch.setattr(language_model, "_OWNER_WORDS", 20)
    got = {r.doc_id: r for r in language_model.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 1).collect()}
    counts = collections.Counter()
    for i, t in rows:
        if i % 5 != 1:
            counts.update([*(t or "").lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    for i, t in rows:
        words = [*(t or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in counts for w in words))
    new = [r for i, r in got.items() if i % 5 == 1 and i < 300]
    assert sum(r.score for r in new) > sum(r.base_score for r in new) + 5 * len(new)
    assert language_model.score_texts(empty, F.lit(False)).count() == 0


def test_language_model_learns_what_follows_rare_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_OWNER_WORDS", 500)
    rng = random.Random(7)
    # Every word is rarer than one in 2000 and is always followed by the same one.
    rows = [(i, " ".join(f"{x}{n}" for n in rng.choices(range(3000), k=20) for x in "ab")) for i in range(1500)]
    rows += [(2000, "a1 b1 a2 b2 a3 b3"), (2001, "a1 b2 a2 b3 a3 b1")]
    got = {r.doc_id: r for r in language_model.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 2000).collect()}
    assert got[2000].base_score == pytest.approx(got[2001].base_score)
    assert got[2000].score > got[2001].score + 3


def test_quality_tells_held_out_junk(spark, docs):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(800)]
    rows = []
    for i in range(600):
        text = " ".join(rng.choices(words, k=80))
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! "), int(i % 3 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = table.where("doc_id < 400").select("doc_id", "quality")
    scored = score_quality(table.drop("quality"), fit_quality(table, labels, dictionary_rows=150, calibration_rows=100))
    held_out = scored.join(table.select("doc_id", "quality"), "doc_id").where("doc_id >= 400")
    assert held_out.where((F.col("score") >= 0.5).cast("int") == F.col("quality")).count() >= 0.95 * held_out.count()
    unlabelled = score_quality(docs, fit_quality(docs, labels.limit(0)))
    assert unlabelled.where("score = 1").count() == docs.count()


def test_quality_scores_keep_the_share_of_good_labels_in_small_samples(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8))) for _ in range(600)]
    rows = []
    for i in range(1400):
        good = int(i % 7 > 0)
        plain = rng.gauss(0.6 if good else 0.4, 0.15)  # the classes overlap
        rows.append((i, " ".join(rng.choice(words[:300] if rng.random() < plain else words[300:]) for _ in range(60)), good))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    for n in (2000, 80):
        model = fit_quality(table, table, dictionary_rows=n, calibration_rows=n)
        assert score_quality(table, model).agg(F.avg("score")).first()[0] == pytest.approx(6 / 7, abs=0.06)


def test_few_bad_labels_still_tell_good_from_bad(spark):
    good, bad = "The river ran past the old mill and the fields. ", "%%% $$$ ### buy ### now $$$ %%% "
    for n_bad in (1, 2):
        rows = [(i, good * (3 + i % 4) + str(i), 1) for i in range(30)] + [(100 + i, bad * 5 + str(i), 0) for i in range(n_bad)]
        table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
        asked = spark.createDataFrame([(1, good * 4), (2, bad * 6)], "doc_id long, text string")
        scores = {r.doc_id: r.score for r in score_quality(asked, fit_quality(table, table)).collect()}
        assert scores[1] > 0.5 > scores[2]


def test_columns_named_like_those_used_inside_stay(spark, docs):
    named = docs.select("doc_id", "text", "source", *(F.lit(5).alias(x) for x in ("mixed_source", "mixed_cdf", "quality_features")))
    mixed = mix_sources(named, source_rates(named))
    assert mixed.columns == named.columns and mixed.agg(F.min("mixed_cdf"), F.max("mixed_source")).first() == (5, 5)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    scored = score_quality(named, fit_quality(named, labels))
    assert scored.columns == [*named.columns, "score"] and scored.agg(F.min("quality_features")).first()[0] == 5


def test_only_longest_conversations_are_rendered(spark):
    # Made-up chat turns: 2 begins 1, 3 equals 1, 4 differs in its second turn, 5 has nulls.
    turns = {1: ["hi", "yes?", "thanks"], 2: ["hi", "yes?"], 3: ["hi", "yes?", "thanks"], 4: ["hi", "no"], 5: [None]}
    rows = [(c, n, "user" if n % 2 == 0 else None, t) for c, ts in turns.items() for n, t in enumerate(ts)]
    table = spark.createDataFrame(rows + rows[:2], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.text for r in render_conversations(table).collect()}
    assert sorted(got) == [1, 4, 5]
    assert got[4] == "<|user|>\nhi<|end|>\n<|unknown|>\nno<|end|>\n"
    parts = render_conversations(table, part_chars=2).where("conv_id = 1").orderBy("part").collect()
    assert len(parts) > 1 and "".join(p.text for p in parts) == got[1]
    assert render_conversations(table.limit(0)).count() == 0


def test_top_k_matches_sorting_all_scores(spark):
    rng = random.Random(4)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(5)]) for i in range(120)]
    vectors += [(200 + i, vectors[0][1]) for i in range(30)]  # ties
    vectors += [(240, [4e5, -3e5, 0.1, 0.0, 2.0]), (241, [-5e5, 5e5, 1.0, 0.0, 0.0])]
    odd = [(300, None), (310, [1.0, None, 0.0, 0.0, 0.0]), (320, [float("nan")] * 5), (330, [float("-inf")] * 5),
           (340, [1e300, 0.0, 0.0, 0.0, 0.0]), (341, [3e38] * 5), (350, [-3e15, 0.0, 0.0, 0.0, 1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    scaled = {i: [math.floor(1024 * x) for x in v] for i, v in vectors}
    want = []
    for q in (i for i in scaled if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(scaled[q], v, strict=True)), i) for i, v in scaled.items() if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:7])]
    got = top_k(table.repartition(5), F.col("vec_id") % 10 == 0, k=7, block_rows=16)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert top_k(table.limit(0), F.lit(True)).count() == 0
    assert top_k(table.where("vec_id < 4"), F.col("vec_id") == 0).count() == 3
