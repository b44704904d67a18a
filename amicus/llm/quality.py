"""Text quality by compression: does a text compress better with good or with bad writing in mind?

Two Zstandard dictionaries are built from excerpts of good and of bad labelled texts. A text is
compressed with each, line by line, and long lines in windows, so that its own earlier content
does not hide what it is like. The normalised difference of the sizes, over the whole text and in
its worst window, and how far the text compresses at all, become a score by logistic calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amicus.llm.storage import free_name

WINDOW_BYTES = 1000
_TELLING_BYTES = 100  # shorter windows say little by themselves
_FRAME_BYTES = 20  # what a frame costs whatever it holds
_FEATURES = 4


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text and the calibration; without dictionaries, a fixed score."""

    bad: bytes
    good: bytes
    means: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]
    fixed: float | None = None


def _compressors(bad: bytes, good: bytes) -> list:
    import zstandard as zstd

    made = []
    for content in (bad, good):
        words = zstd.ZstdCompressionDict(content)
        words.precompute_compress(level=3)
        made.append(zstd.ZstdCompressor(dict_data=words, level=3, write_checksum=False,
                                        write_content_size=False, write_dict_id=False))
    return made


def _features(text: bytes, compressors: list) -> tuple[float, ...]:
    windows = [line[i:i + WINDOW_BYTES] for line in text.split(b"\n") for i in range(0, len(line), WINDOW_BYTES)]
    windows = windows or [b""]
    bad, good = (np.array([len(c.compress(w)) for w in windows], dtype=float) for c in compressors)
    sizes = np.array([len(w) for w in windows], dtype=float) + _FRAME_BYTES
    difference, ratio = (bad - good) / np.maximum(bad, good), np.minimum(bad, good) / sizes
    telling = sizes >= min(_TELLING_BYTES + _FRAME_BYTES, sizes.max())
    return ((bad.sum() - good.sum()) / max(bad.sum(), good.sum()), difference[telling].min(),
            ratio[telling].min(), np.minimum(bad, good).sum() / sizes.sum())


def _with_features(rows: DataFrame, bad: bytes, good: bytes) -> DataFrame:
    """Replace ``text`` by the features of the whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(bad, good)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            found = [_features(x.as_buffer().to_pybytes() if x.is_valid else b"", compressors)
                     for x in batch.column(at)]
            yield batch.set_column(at, "features", pa.array(found, pa.list_(pa.float64())))

    schema = ", ".join(f"`{n}` {t}" if n != "text" else "features array<double>" for n, t in rows.dtypes)
    return rows.mapInArrow(measure, schema)


def _logistic(x: np.ndarray, y: np.ndarray, rows: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic model, intercept first; each example stands for that many ``rows``."""
    rows = rows / rows.mean()
    x = np.column_stack([np.ones(len(x)), x])
    weights, penalty = np.zeros(x.shape[1]), ridge * len(x) * np.eye(x.shape[1])
    penalty[0, 0] = 1e-9
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (rows * p * (1 - p) + 1e-9)[:, None]).T @ x + penalty,
                               x.T @ (rows * (p - y)) + penalty @ weights)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, dictionary_rows: int = 4000, calibration_rows: int = 2500,
                excerpt_bytes: int = 1000, dictionary_bytes: int = 32_000, quality: str = "quality",
                doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Learn from a bounded sample of labelled documents: 1 is good, 0 is bad, others are ignored.

    Of each class, chosen by a hash of the id, ``dictionary_rows`` documents give an excerpt of
    ``excerpt_bytes`` each, and ``calibration_rows`` others are measured whole, weighted so that
    both classes count as often as among all labels, whatever the sample's size. If a class
    is missing, every text gets the share of good labels (one more good one counted) as its score.
    """
    import zstandard as zstd

    marked = labels.where(F.col(quality).isin(0, 1)).groupBy(F.col(doc_id).alias("labelled_id")) \
        .agg(F.min(quality).cast("int").alias("good"))
    order = [F.xxhash64("labelled_id"), F.col("labelled_id")]
    n = dictionary_rows + calibration_rows
    sample = marked.where("good = 0").orderBy(*order).limit(n).unionByName(marked.where("good = 1").orderBy(*order).limit(n))
    # At most 2 * n ids are broadcast. Both uses of a document are told apart by another hash.
    chosen = docs.select(F.col(doc_id).alias("labelled_id"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .join(F.broadcast(sample), "labelled_id")
    share = F.pmod(F.xxhash64(F.lit(1), "labelled_id"), F.lit(n))
    length = F.greatest(F.length("text") - excerpt_bytes, F.lit(0)) + 1
    excerpt = F.substring("text", (F.pmod(F.xxhash64("labelled_id"), length) + 1).cast("int"), F.lit(excerpt_bytes))
    rows = chosen.where(share < dictionary_rows).select("labelled_id", "good", excerpt.alias("text")).collect()
    excerpts = [[r.text.encode() for r in sorted(rows) if r.good == g and r.text] for g in (0, 1)]
    if not all(excerpts):
        counts = [len(x) for x in excerpts]
        return QualityModel(b"", b"", (), (), (), (counts[1] + 1) / (sum(counts) + 1))
    dictionaries = []
    for texts in excerpts:
        try:
            dictionaries.append(zstd.train_dictionary(dictionary_bytes, texts).as_bytes())
        except zstd.ZstdError:  # too few texts to find what they share: take them as they are
            dictionaries.append(b"".join(texts)[-dictionary_bytes:].ljust(8, b" "))
    measured = _with_features(chosen.where(share >= dictionary_rows).select("labelled_id", "good", "text"),
                              *dictionaries).collect()
    if len({r.good for r in measured}) < 2:  # too few labels to spare any of a class
        measured = [(0, g, _features(t, _compressors(*dictionaries)))
                    for g in (0, 1) for t in excerpts[g]]
    measured = sorted(measured)
    x, y = np.array([r[2] for r in measured]), np.array([r[1] for r in measured])
    labelled = {r.good: r.n for r in marked.groupBy("good").agg(F.count("*").alias("n")).collect()}
    stands_for = np.array([labelled[g] for g in (0, 1)]) / np.maximum(np.bincount(y, minlength=2), 1)
    means, scales = x.mean(0), np.maximum(x.std(0), 1e-9)
    return QualityModel(*dictionaries, tuple(means), tuple(scales), tuple(_logistic((x - means) / scales, y, stands_for[y])))


def score_quality(docs: DataFrame, model: QualityModel, score: str = "score", text: str = "text") -> DataFrame:
    """Add a score from 0 to 1 for every whole text; a null text counts as empty. Other columns stay."""
    if model.fixed is not None:
        return docs.withColumn(score, F.lit(float(model.fixed)))

    @F.pandas_udf("array<double>")
    def measured(texts):
        import pandas as pd
        compressors = _compressors(model.bad, model.good)
        return pd.Series([_features((x or "").encode(), compressors) for x in texts])

    features = free_name(docs, "quality_features")
    linear = F.lit(model.weights[0])
    for i in range(_FEATURES):
        linear = linear + (F.col(features)[i] - model.means[i]) / model.scales[i] * model.weights[i + 1]
    return docs.withColumn(features, measured(text)) \
        .withColumn(score, 1 / (1 + F.exp(-linear))).drop(features)
