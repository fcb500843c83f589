"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) with the columns of ``documents`` and returns
them for what it keeps; the last returns packed pieces. Every stage's result is
stored before the next one starts, so a stop costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.llm import mixing, packing, personal, simhash, toxicity
from clickscore.llm.storage import read_table, written


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learnt from the folder's labels, finds toxic."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, read_table(spark, folder, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document stored first of each near-duplicate group."""
    return simhash.first_of_groups(docs, width=4, distance=4)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    return personal.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that no source, language or form of text dominates; those of rare ones can repeat."""
    return mixing.sample(mixing.mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048, end_id=1)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
