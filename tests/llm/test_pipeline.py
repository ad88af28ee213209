"""The pipeline's stages on the odd tables: whole columns, kept clean rows, and sequences at the end."""

from __future__ import annotations

import corpus_pipeline
from tests.helpers import data_dir


def test_stages_keep_columns_and_end_in_sequences(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.dtypes == columns
        assert before * 0.8 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` != 2048").count() <= 1


def test_clashing_columns_and_repeated_ids_lose_nothing(spark):
    # Made-up rows: two texts under one id, and columns named like results.
    words = "alder birch cedar dogwood elm fir gingko hazel iris juniper kapok larch maple".split()
    rows = [(i, " ".join(words[i % 7 :] + words[: i % 5] + [f"tree{i}"] * 9), "en", i / 8, f"p{i}") for i in range(12)]
    rows += [(3, "an altogether different text about the sea and the ships on it", "en", 0.5, "q"), (None, "no id at all", "en", 0.1, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string")
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, "").cache()
        assert sorted(map(str, docs.collect())) == sorted(str(r) for r in spark.createDataFrame(rows, docs.schema).collect())
