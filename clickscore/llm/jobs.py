"""One job per operator over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.llm import licenses, merkle, mixing, packing, personal, resampling, simhash, templates, threshold, token_files, toxicity, vantage, warc
from clickscore.llm.storage import read_table


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings by cosine for every fiftieth row, found with vantage-point trees."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vantage.nearest_by_cosine(rows, rows.where(F.col("id") % 50 == 0), k=5)


def top_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 highest whole-number inner products for every hundredth embedding, exactly."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return threshold.top_inner_products(rows, rows.where(F.col("id") % 100 == 0), k=10)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprints of 4-word shingles, linked at 4 bits or fewer."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), width=4, distance=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens of the 50k byte-level vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer, capacity=2048, end_id=1)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives with repeated payloads as revisits, and read back."""
    return warc.archive_pages(read_table(spark, folder, "pages"), min_bytes=0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without site templates."""
    return templates.extract_text(read_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score(docs, toxicity.fit(docs, read_table(spark, folder, "labels")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight, keeping probability and copies in a mix that is more even than the corpus."""
    mixed = mixing.mix(read_table(spark, folder, "documents"))
    return mixed.select("doc.doc_id", "doc.source", "doc.lang", "topic", "tokens", "weight", "probability", "sampled", "copies")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data found in every document."""
    return personal.find_personal_data(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the quarter of the longer ones drawn by it."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=25, seed=7)


def token_files_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as ids of the 49k word vocabulary and read back from the files by doc_id."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.store_and_read(read_table(spark, folder, "documents"), tokenizer, end_id=2, by_word=True)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hash tree over all documents, checked against a copy of which every other document has lost its line breaks."""
    even = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    copy = F.when(even, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return merkle.dataset_manifest(read_table(spark, folder, "documents"), {"text": copy})
