"""Each operator applied to a folder of Parquet tables, ``(spark, folder)``."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.llm.exact_search import top_k, whole_numbers
from lexirank.llm.language import fit_languages, identify_languages
from lexirank.llm.likelihood import score_texts
from lexirank.llm.near_duplicates import near_duplicate_groups
from lexirank.llm.neighbours import nearest
from lexirank.llm.packing import pack_sequences
from lexirank.llm.personal_data import KINDS, find_personal_data, fit_on_patterns
from lexirank.llm.phrases import collocations
from lexirank.llm.secret_scan import find_secrets
from lexirank.llm.templates import contaminated_documents
from lexirank.llm.url_rules import judge_urls
from lexirank.sources.tables import read_table

#: Hosts and paths that a crawl skips or takes.
URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""


def tokenizer_file(name: str) -> str:
    """A file of the public tokenizers in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fixed number below ``folds`` for each document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counts(spans: Column, kinds: Sequence[str]) -> list[Column]:
    found = F.transform(spans, lambda s: s["kind"])
    return [(F.size(found) - F.size(F.array_remove(found, k))).cast("long").alias(f"n_{k}") for k in kinds]


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents", "doc_id", "text"), shingle=3, max_bits=2)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the common kinds, and all spans."""
    found, _ = find_secrets(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    common = ("assign", "access", "hex")
    base = F.filter("spans", lambda s: s["kind"].isin(*common))
    return found.select(
        F.col("path").alias("doc_id"),
        *_counts(F.col("spans"), common),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule and verdict for every page's URL."""
    return judge_urls(read_table(spark, tables_dir, "pages", "page_id", "url"), spark.sql(URL_RULES), default="allow")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, verbatim or with exchanged values."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return contaminated_documents(docs, read_table(spark, tables_dir, "benchmark", "item_id", "text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from labels of two thirds of them."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang").withColumn("held_out", _fold(3) == 1)
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    languages = fit_languages(docs.where("not held_out").select("lang", "text"), vocabulary)
    found = identify_languages(docs.select("doc_id", "held_out", "text"), languages, vocabulary)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text").withColumn("learned", _fold(10) != 0)
    return score_texts(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, with a checksum of their ids."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return pack_sequences(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of pattern finds, and all spans."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = find_personal_data(docs, fit_on_patterns(docs)).select("doc_id", "personal")
    base = F.filter("personal", lambda s: s["by_pattern"])
    return found.select(
        "doc_id",
        *_counts(base, KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("personal")).alias("spans"),
    )


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 with the highest inner product in whole 64ths."""
    vectors = whole_numbers(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"), 64)
    return top_k(vectors, vectors.where("id % 20 = 0"), k=20)


def set_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return collocations(read_table(spark, tables_dir, "documents", "lang", "text"))
