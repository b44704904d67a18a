"""From raw documents to packed training sequences, in stages that each write a table.

Every stage is a function ``(spark, docs, folder) -> DataFrame``. It works on all documents that the
stage before kept and returns them with the same columns; the last returns where their
tokens lie in training sequences. ``folder`` holds the tables, labels among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus.llm.encoding import tokenizer_path
from amicus.llm.exact_dedup import drop_exact_duplicates
from amicus.llm.mixing import mix_sources, source_rates
from amicus.llm.packing import pack, token_pieces
from amicus.llm.quality import score_quality
from amicus.llm.queries import PACKING_END_ID, SEQUENCE_TOKENS, quality_model
from amicus.llm.similarity_join import drop_similar_documents
from amicus.llm.storage import documents, free_name, staged

# A document goes only when it is likelier bad than good.
LEAST_SCORE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    score = free_name(docs, "quality_score")
    scored = score_quality(docs, quality_model(spark, docs, folder), score=score)
    return scored.where(F.col(score) >= LEAST_SCORE).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of those with equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by 80 % equal five-word shingles."""
    return drop_similar_documents(docs, words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that small sources weigh more, in random order."""
    return mix_sources(docs, source_rates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return pack(token_pieces(docs, tokenizer_path("word_bpe_49k.json"), PACKING_END_ID, SEQUENCE_TOKENS),
                SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("mixture", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written to the shared folder and read again."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
