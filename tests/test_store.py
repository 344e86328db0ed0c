"""Tables kept as a base and change sets, in buckets, and rebuilt only when something they read changed."""

from __future__ import annotations

import os
import re

import pytest

from larder.operators import basket, gold
from larder.plans import refresh
from larder.sources.store import GONE, Layout, TableStore
from tests.test_ingest import write
from tests.test_plans import plan_of


def test_changes_write_in_proportion_to_their_size(spark, tmp_path):
    store, schema = TableStore(spark, str(tmp_path)), f"id bigint, v string, {GONE} boolean"
    expected: dict[int, str] = {}

    def change(rows):
        store.publish({"t": store.write_changes("t", spark.createDataFrame(rows, schema), ["id"])})
        expected.update({i: v for i, v, gone in rows if not gone})
        for i, _, gone in rows:
            if gone:
                expected.pop(i, None)
        assert dict(store.read("t").collect()) == expected
        return store.current()["t"]

    base = change([(i, "a", False) for i in range(100)]).path
    assert change([(1, "b", False), (200, "b", False), (2, None, True)]).path == base
    # A change set of like size joins the one before it; the base is left alone.
    assert [n for _, n in change([(1, "c", False), (300, "c", False), (301, "c", False)]).changes] == [5]
    assert change([]).path == base
    large = change([(i, "d", i % 2 == 0) for i in range(60)])
    assert large.path != base and not large.changes and large.rows == len(expected)


def test_sums_add_up_over_change_sets(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for rows in ([(i, 1) for i in range(50)], [(1, 5), (99, 2)], [(1, 7)]):
        store.publish({"t": store.write_changes("t", spark.createDataFrame(rows, "id bigint, n bigint"), ["id"], sums=["n"])})
    got = dict(store.read("t").collect())
    assert (got[1], got[2], got[99], len(got)) == (13, 1, 2, 51)


def test_bucketed_orders_and_lines_meet_without_a_shuffle(spark, tmp_path):
    store, by_order = TableStore(spark, str(tmp_path / "it's")), Layout(bucket_by=("order_id",))
    orders = spark.range(200).selectExpr("id order_id", "id % 7 user_id", "cast(id % 7 as int) order_dow", "cast(id % 24 as int) order_hour_of_day")
    lines = spark.range(900).selectExpr("id % 210 order_id", "id % 11 product_id", "1 add_to_cart_order", "cast(0 as smallint) reordered")
    store.refresh({"orders": orders, "lines": lines}, {"orders": by_order, "lines": by_order})
    # As another session would find them.
    for table in spark.catalog.listTables():
        if table.name.startswith("larder_"):
            spark.sql(f"drop table {table.name}")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        items = gold.fact_order_items(store.read("lines"), store.read("orders"))
        assert "Exchange" not in plan_of(items)
        assert items.count() == lines.join(orders, "order_id").count()
        pairs = plan_of(basket.pair_counts(basket.baskets(store.read("lines"))))
        # Only the pieces of very large baskets are dealt out, by order and piece.
        assert not re.search(r"hashpartitioning\(order_id#\w+, \d+\)", pairs)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


HEADERS = "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\n"
LINES = "order_id,product_id,add_to_cart_order,reordered\n"
