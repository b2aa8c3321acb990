"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, as Parquet. All stages but the last
return documents in their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.llm import minhash, quality, queries, repeats, toxicity
from anomalog.llm.storage import bound_batches, shared_folder


def fold(docs: DataFrame) -> DataFrame:
    """The documents as doc_id, text and `row`, all other columns and the given doc_id, so that no name can clash.

    Those without an id are known by a hash of their text. Such hashes start at 2**62, so that of equal
    texts one with an id of its own comes first.
    """
    hashed = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    others = F.struct(*[name for name in docs.columns if name != "text"])
    return docs.select(F.coalesce("doc_id", hashed).alias("doc_id"), "text", others.alias("row"))


def unfold(folded: DataFrame, docs: DataFrame) -> DataFrame:
    """Folded documents in the columns that `docs` has."""
    return folded.select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])


def count_chars(docs: DataFrame) -> DataFrame:
    """The documents with n_chars, where they have it, in line with their changed texts."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that are too short, too repetitive or mostly such lines."""
    bound_batches(spark)
    judged = fold(docs).withColumn("judged", quality.judge("text")).where("judged.kept")
    return count_chars(unfold(judged.withColumn("text", F.col("judged.cleaned")), docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier finds toxic; it is fitted on labelled documents among these."""
    labels = queries.read(spark, sf_dir, "labels").where(~queries.held_out())
    scorer = toxicity.fit(docs, labels)
    return docs.where(toxicity.score(scorer, "text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-equal texts, once if its row is repeated.

    Documents without an id are compared as well, and keep none.
    """
    bound_batches(spark)
    folded = fold(docs)
    kept = minhash.near_duplicates(spark, folded).where("doc_id = component_id").select("doc_id")
    return unfold(folded.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; characters cut in half go as well."""
    bound_batches(spark)
    trimmed = repeats.remove_repeats(spark, fold(docs))
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    return count_chars(unfold(trimmed.withColumn("text", F.when(F.col("n_spans") > 0, left).otherwise(F.col("text"))), docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' token ids and their places in the training sequences."""
    bound_batches(spark)
    return queries.pack_documents(spark, docs)


STAGES = [
    ("quality rules", clean),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs, folder = queries.read(spark, sf_dir, "documents"), shared_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
