"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the
folder of tables; what it returns is written and read again as the next one's
input.  All stages but the last return the columns of ``documents``.

1. Drop documents whose language can't be told, and set ``lang`` for the others.
2. Keep one document of each group of near duplicates.
3. Drop documents that hold questions of the ``benchmark`` table.
4. Replace personal data by placeholders.
5. Pack the rest into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.llm.language import keep_known_languages
from lexirank.llm.near_duplicates import drop_near_duplicates
from lexirank.llm.packing import pack_sequences
from lexirank.llm.personal_data import redact_personal_data
from lexirank.llm.queries import tokenizer_file
from lexirank.llm.storage import stored
from lexirank.llm.templates import drop_contaminated
from lexirank.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_known_languages(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark", "item_id", "text"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_sequences(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the folder's ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
