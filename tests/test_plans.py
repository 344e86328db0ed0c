"""Physical plans keep the shape the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from larder.plans import analysis, star

ROW_AT_A_TIME = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize(
    "job",
    [
        star.fact_order_items,
        star.dim_users,
        analysis.market_basket_pairs,
        analysis.association_rules,
        analysis.reorder_rate_by_department,
        analysis.customer_360,
        analysis.executive_kpis,
        analysis.best_sellers_by_aisle,
    ],
)
def test_no_python_rows_or_cartesian_products(spark, folder, job):
    text = plan_of(job(spark, folder))
    assert not any(op in text for op in ROW_AT_A_TIME), job.__name__


def test_lookups_are_broadcast(spark, folder):
    assert "BroadcastHashJoin" in plan_of(star.dim_products(spark, folder))


def test_top_k_limits_before_the_shuffle(spark, folder):
    text = plan_of(analysis.all_product_companions(spark, folder))
    assert text.count("WindowGroupLimit") >= 2


def test_scans_read_only_needed_columns(spark, folder):
    text = plan_of(star.fact_order_items(spark, folder))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("delivered_at" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(order_id)]" in text


def test_a_side_is_broadcast_by_what_its_rows_hold(spark):
    from pyspark.sql import functions as F

    from larder.functions.joins import hot_key_side

    entries = spark.range(100).selectExpr("id % 2 k", "id v")
    gathered = entries.groupBy("k").agg(F.collect_list("v").alias("all"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_of(entries.join(hot_key_side(gathered, 10), "k"))
        assert "BroadcastHashJoin" not in plan_of(entries.join(hot_key_side(gathered, 10, made_of=entries), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
