"""From raw documents to packed training sequences: each stage works on what the one before kept.

Every stage takes (spark, docs, folder) and returns the columns of ``documents``,
the last one the place of each document in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.grading import keep_well_graded
from larder.llm.mixing import mixed_rows
from larder.llm.near_duplicates import keep_one_per_component
from larder.llm.packing import pack_documents, token_estimate
from larder.llm.repeated_passages import without_repeated_passages
from larder.session import work_dir


def reject_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that probably get the best grade, by the folder's labels."""
    return keep_well_graded(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_component(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages of 200 bytes or more that occur more than once out of the texts."""
    return without_repeated_passages(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source as often as its weight asks for."""
    return mixed_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack_documents(docs, token_estimate(F.col("text")))


STAGES = [
    ("quality classifier", reject_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = work_dir(spark, f"corpus/{spark.sparkContext.applicationId}-{spark.sql('select uuid()').first()[0]}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
