"""The stages of the corpus pipeline on repeated rows, rows without an id, clashing columns and no rows."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

#: Names that the operators themselves use for their results.
CLASHING = ["kept", "n_bytes", "n_spans", "row", "judged", "component_id", "repeated_ranges", "trimmed", "ids"]


@pytest.fixture(scope="module")
def texts():
    # made-up texts of random words
    chance = random.Random(3)
    return ["\n".join(" ".join(f"w{chance.randrange(5000)}" for _ in range(12)) for _ in range(8)) for _ in range(5)]


def landed(spark, docs, folder):
    """The table as a stage hands it on: written and read again."""
    docs.write.parquet(str(folder))
    return spark.read.parquet(str(folder))


def test_each_text_is_kept_once(spark, texts, tmp_path):
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (3, texts[4]), (4, None)]
    docs = spark.createDataFrame([(doc_id, text, len(text or "")) for doc_id, text in rows], "doc_id long, text string, n_chars int")
    docs = docs.withColumns({name: F.concat(F.lit(name), F.left("text", F.lit(9))) for name in CLASHING})
    for number, stage in enumerate((corpus_pipeline.clean, corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats)):
        docs = landed(spark, stage(spark, docs, ""), tmp_path / str(number))
    assert docs.columns == ["doc_id", "text", "n_chars", *CLASHING]
    wanted = [(1, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[3]), (3, texts[4])]
    wanted = [(doc_id, text, len(text), *(name + text[:9] for name in CLASHING)) for doc_id, text in wanted]
    assert sorted(map(tuple, docs.collect()), key=str) == sorted(wanted, key=str)


def test_toxic_documents_go_and_the_rest_is_packed(spark, texts, tmp_path):
    # the insult is made up, so that only the labels can tell
    rows = [(n, f"{texts[n % 5]} {n}{' you grobian' if n % 4 == 0 else ''}", n) for n in range(200)] + [(None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    docs.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    clean = landed(spark, corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)), tmp_path / "clean")
    assert clean.columns == docs.columns
    assert {row.doc_id for row in clean.collect()} == {n for n in range(200) if n % 4} | {None}
    packed = corpus_pipeline.pack(spark, clean, str(tmp_path)).groupBy("doc_id").agg(F.sum("length").alias("packed"), F.max("doc_tokens").alias("tokens"))
    found = packed.collect()
    assert len(found) == clean.count() and all(row.packed == row.tokens for row in found)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, n_chars int")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = landed(spark, stage(spark, docs, str(tmp_path)), tmp_path / str(number))
    assert docs.isEmpty()
