"""CSV bronze ingestion, the load log and all-or-nothing publishing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from larder.sources.store import TableStore


def write(path, text: str, mtime: float = 1_767_578_400.0):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_failed_refresh_keeps_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "gold"))
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    store.refresh({"t": good, "u": good})
    bad = spark.createDataFrame([("x",)], "v string").select(F.col("v").cast("bigint").alias("id"))
    with pytest.raises(Exception):
        store.refresh({"u": good.limit(1), "t": bad})
    assert store.read("t").count() == 2
    assert store.read("u").count() == 2
