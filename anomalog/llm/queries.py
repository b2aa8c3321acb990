"""Corpus jobs over the tables of a data folder: documents, pages and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalog.llm import (
    bpe, hard_negatives, licenses, minhash, packing, quality, repeats, spelling, token_counts, token_files, toxicity, warc,
)
from anomalog.llm.storage import Tables, bound_batches, shared_folder
from anomalog.llm.tokens import batch_encoder

WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def token_count(ids: str) -> F.Column:
    return (F.length(ids) / 4).cast("long")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests."""
    documents = read(spark, data_dir, "documents")
    encoded = documents.select("doc_id", bpe.encode_texts(spark, "text", tokenizer).alias("ids"))
    decoded = encoded.select("*", bpe.decode_ids(spark, "ids", tokenizer).alias("decoded"))
    return decoded.select(
        "doc_id", token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into web archives, equal payloads once, and list the records read back."""
    tables, folder = Tables(spark, "archive-index"), shared_folder(spark, "archives")
    linked = warc.link_repeats(read(spark, data_dir, "pages"), tables)
    records = warc.read_archives(spark, warc.write_archives(linked, folder, tables), folder)
    return records.select(
        "page_id", "payload_bytes", F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer: str = WORD_TOKENIZER, end_id: int = 1) -> DataFrame:
    """Documents' ids, each with an end id, cut and packed into sequences of at most 2048."""
    return packing.pack(documents, encode=batch_encoder(spark, tokenizer, end_id))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(spark, read(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def store_token_ids(spark: SparkSession, data_dir: str, tokenizer: str = BYTE_TOKENIZER, end_id: int = 2) -> DataFrame:
    """Write all documents' ids in doc_id order as addressable files, and read each document's range back."""
    tables, folder = Tables(spark, "token-files"), shared_folder(spark, "tokens")
    ordered = read(spark, data_dir, "documents").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = token_files.write_token_files(ordered, folder, tables, encode=batch_encoder(spark, tokenizer, end_id))
    return token_files.read_token_files(spark, files, folder).select(
        "doc_id", "start", token_count("ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents by shingles of four words; the smallest doc_id of a group is kept."""
    found = minhash.near_duplicates(spark, read(spark, data_dir, "documents"), size=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is kept."""
    measured = read(spark, data_dir, "documents").select("doc_id", quality.judge("text", cleaned=False).alias("found"))
    return measured.select("doc_id", "found.*").drop("cleaned")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> F.Column:
    """A fifth of all documents, fixed by their ids, that no model is fitted on."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == 0


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.Scorer:
    labels = read(spark, data_dir, "labels").where(~held_out())
    return toxicity.fit(read(spark, data_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a classifier fitted on labels outside the held-out fifth."""
    scored = read(spark, data_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), toxicity.score(fit_toxicity(spark, data_dir), "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that occur elsewhere too."""
    trimmed = repeats.remove_repeats(spark, read(spark, data_dir, "documents").select("doc_id", "text"))
    return trimmed.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
                          F.sha2("kept", 256).alias("kept_sha256"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each document, with coverage and place."""
    return licenses.scan_documents(read(spark, data_dir, "documents"))


def group_spellings(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Frequent words of a corpus, and the more usual spelling that each stands for."""
    bound_batches(spark)
    return spelling.group_variants(spelling.count_words(documents), Tables(spark, "spelling")).select(
        "word", "form", "root", "n", "n_near", "form_n")


def mine_hard_negatives(spark: SparkSession, embeddings: DataFrame, every: int = 50, scale: int = 256) -> DataFrame:
    """Hard negatives of each vector whose vec_id `every` divides, scored in whole numbers of 1/`scale`.

    Vectors with a null, infinite or undefined component take no part.
    """
    bound_batches(spark)
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = embeddings.where(~unusable).select(
        F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    found = hard_negatives.mine_hard_negatives(rows, F.col("id") % every == 0, Tables(spark, "hard-negatives"))
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer: str = BYTE_TOKENIZER, limit: int = 1024) -> DataFrame:
    """How many bytes and tokens each document has, and whether it exceeds a context of `limit` tokens."""
    counted = read(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(spark, "text", tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
