"""Each corpus job over a folder of tables, with its production settings."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.exact_copies import find_exact_copies
from larder.llm.grading import fit_on_ratings, grade_documents, ratings_of
from larder.llm.hard_negatives import mine_hard_negatives
from larder.llm.language_model import score_texts
from larder.llm.main_text import extract_main_text
from larder.llm.mixing import mix_sources
from larder.llm.near_duplicates import near_duplicate_components
from larder.llm.nearest import nearest_vectors
from larder.llm.packing import pack_documents, token_estimate
from larder.llm.quality_rules import judge_quality
from larder.llm.repeated_passages import remove_repeated_passages
from larder.llm.shards import write_shards
from larder.llm.source_audit import audit_sources
from larder.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate component: five-word shingles, 75 % similar or more."""
    return near_duplicate_components(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    kept = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether the rules keep it."""
    return judge_quality(_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of each document, sources weighing 5, 2, 1 in turn."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard that each document was written to, read from the written shards; they hold at most 64 MiB of text."""
    path = work_dir(spark, f"shards/{uuid4()}")
    write_shards(_table(spark, folder, "documents"), path, 64 << 20, F.octet_length("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    written = spark.read.schema("doc_id bigint, text string, shard string").parquet(path)
    rows = written.select("doc_id", F.substring("shard", 2, 64).alias("shard"), size.alias("row_bytes"))
    shards = rows.groupBy("shard").agg(F.sum("row_bytes").alias("shard_bytes"))
    return rows.join(shards, "shard").select("doc_id", "shard", F.length("shard").alias("shard_bits"), "row_bytes", "shard_bytes")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest other embeddings of every fiftieth one, by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document, learnt from the labelled ones, and whether training keeps it."""
    docs = _table(spark, folder, "documents")
    graded = grade_documents(docs, fit_on_ratings(docs, ratings_of(_table(spark, folder, "labels"))))
    tail = lambda k: F.get("tails", F.lit(k - 1))
    return graded.select("doc_id", "expected_grade", tail(1).alias("at_least_1"), tail(2).alias("at_least_2"), F.coalesce(tail(2) >= 0.5, F.lit(True)).alias("kept"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences: pieces of documents with their texts, by sequence and place."""
    return pack_documents(_table(spark, folder, "documents"), token_estimate(F.col("text")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of nine tenths of them, chosen by the hash of their ids."""
    return score_texts(_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 10 == 0)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The terms and the other sources that set each source of a language apart."""
    return audit_sources(_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each text stays: the one with the largest id."""
    return find_exact_copies(_table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, after every seventh took on the next of ten labels."""
    vectors = _table(spark, folder, "embeddings")
    vectors = vectors.withColumn("label", F.when(F.col("vec_id") % 7 == 0, F.pmod(F.col("label") + 1, F.lit(10))).otherwise(F.col("label")))
    return mine_hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
