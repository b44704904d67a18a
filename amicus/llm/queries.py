"""Named jobs over a folder of training-data tables, each a function ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amicus.llm.chat import render_conversations
from amicus.llm.encoding import tokenizer_path
from amicus.llm.exact_dedup import exact_duplicates
from amicus.llm.language_model import score_texts
from amicus.llm.lexical_search import search_documents
from amicus.llm.mixing import mix_sources, source_rates
from amicus.llm.packing import pack, token_pieces
from amicus.llm.quality import QualityModel, fit_quality, score_quality
from amicus.llm.quality_rules import check_quality
from amicus.llm.similarity_join import similar_documents
from amicus.llm.storage import documents, staged
from amicus.llm.token_alignment import align_tokens
from amicus.llm.token_counts import count_tokens
from amicus.llm.token_files import read_documents, seek_table, write_token_files
from amicus.llm.topk import top_k
from amicus.session import new_work_dir

SEQUENCE_TOKENS = 4096
PACKING_END_ID = 1
FILE_END_ID = 0
TOKEN_LIMIT = 512
GOOD_SCORE = 0.7


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated so that small sources weigh more, in random order."""
    docs = documents(spark, folder)
    return mix_sources(docs, source_rates(docs), copy="copy")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a language model of the other four fifths."""
    return score_texts(documents(spark, folder), id_share(5) == 1)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 % equal four-word shingles."""
    return similar_documents(documents(spark, folder), words=4, percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    pieces = token_pieces(documents(spark, folder), tokenizer_path("word_bpe_49k.json"),
                          PACKING_END_ID, SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS)


def id_share(parts: int, doc_id: str = "doc_id") -> Column:
    """One of ``parts`` equal shares that a document's id falls into, for held-out tests."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts, F.lit(0))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> QualityModel:
    """A quality model of all labelled documents but the held-out quarter."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return fit_quality(docs, labels.where(id_share(4) != 2))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough to keep."""
    docs = documents(spark, folder)
    scored = score_quality(docs.select("doc_id", "text"), quality_model(spark, docs, folder))
    return scored.select("doc_id", (id_share(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of the logged conversations that are not the beginning of a longer one."""
    return render_conversations(spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy of its text that stays, and how many there are."""
    return exact_duplicates(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = count_tokens(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back, and return a checksum of each one's ids."""
    files = new_work_dir(spark, "token-files")
    write_token_files(documents(spark, folder), files, tokenizer_path("byte_bpe_50k.json"), FILE_END_ID)
    return read_documents(staged(seek_table(spark, files), "seek-table")).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return top_k(vectors, F.col("vec_id") % 100 == 0, k=10)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition statistics of every document, and whether the quality rules keep it."""
    return check_quality(documents(spark, folder))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return search_documents(documents(spark, folder), items)


def token_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens correspond between a byte-level and a sentencepiece vocabulary."""
    return align_tokens(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"),
                        tokenizer_path("piece_bpe_32k.model"))[0]
