"""Turn raw documents into packed training sequences, stage by stage.

Each stage is a function (spark, docs, folder) whose result is written and read
again as the next stage's documents. ``folder`` holds the tables that stages
consult: labels and benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.llm.decontamination import without_leaks
from ludoscope.llm.near_duplicates import without_near_duplicates
from ludoscope.llm.packing import pack_corpus
from ludoscope.llm.personal_data import mask_personal_data
from ludoscope.llm.quality_rules import good_documents
from ludoscope.session import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the fixed checks or the learned rules reject."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all pieces of all documents in sequences of 2048 tokens."""
    return pack_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [("quality", quality), ("deduplicate", deduplicate), ("decontaminate", decontaminate),
          ("mask", mask), ("pack", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
