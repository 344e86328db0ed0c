"""Shards stay under their limit, cover every row once and split only where they must."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from larder.llm.queries import document_shards
from larder.llm.shards import shard_rows, write_shards


@pytest.mark.parametrize("limit", [10**9, 20_000, 900, 1])
def test_limits_and_splits(spark, limit):
    r = random.Random(1)
    rows = [(i, "x" * r.randint(0, 300), 0) for i in range(600)] + [(1000, "y" * 5000, 0), (1001, None, 0), (None, "null id", 0), (7, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard int")
    got = shard_rows(docs, limit, F.octet_length("text")).collect()
    assert sorted(map(str, (r["doc_id"] for r in got))) == sorted(str(i) for i, *_ in rows)
    held: dict[str, list] = {}
    for d in got:
        held.setdefault(d["shard"], []).append(d)
    for shard, own in held.items():
        total = sum(d["row_bytes"] for d in own)
        assert {d["shard_bytes"] for d in own} == {total} and {d["shard_bits"] for d in own} == {len(shard)}
        assert total <= limit or len({d["doc_id"] for d in own}) == 1
        # Its parent was too large, so splitting it was needed.
        if shard:
            assert sum(d["row_bytes"] for d in got if d["shard"].startswith(shard[:-1])) > limit
    assert shard_rows(docs.limit(0), limit, F.octet_length("text")).count() == 0


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = spark.range(500).select(F.when(F.col("id") >= 100, F.col("id")).alias("doc_id"), F.concat(F.repeat(F.lit("z"), 100), F.lpad("id", 4, "0")).alias("text"), F.lit(7).alias("_prefix"))
    write_shards(docs, str(tmp_path / "out"), 9000, F.octet_length("text"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(tuple, back.select(*docs.columns).collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)
    held = back.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("doc_id").alias("ids")).collect()
    assert len(held) > 5 and all(s["bytes"] <= 9000 or s["ids"] == 0 for s in held)


def test_documents_are_read_from_their_shards(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)))
    got = document_shards(spark, folder).select("doc_id", "row_bytes").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, docs.collect()))
