"""Forecasts, price changes, substitutes and aisle order on hand-built rows and the given tables."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from larder.operators import stock
from larder.plans.model import Warehouse
from tests.test_plans import plan_of
from tests.test_sales import CHECKOUTS, LINES, PRICES, at


def test_forecasts_beat_last_week_and_ignore_what_comes_later(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.01"))
    lines, checkouts = wh.lines, wh.raw.checkouts
    got = stock.demand_forecast(lines, checkouts).toPandas()
    past = got[got.actual_units.notna()]
    assert got.forecast_units.ge(0).all() and past.week_start.nunique() == 4 and got.week_start.nunique() == 5
    days = {(r["product_id"], r["day"]): r["n"] for r in lines.where("order_id is not null").distinct().join(checkouts, "order_id").groupBy("product_id", F.to_date("placed_at").alias("day")).agg(F.count("*").alias("n")).collect()}
    bought = lambda p, start: sum(days.get((p, start + dt.timedelta(i)), 0) for i in range(7))
    repeat = [bought(p, w - dt.timedelta(7)) for p, w in zip(past.product_id, past.week_start)]
    assert [bought(p, w) for p, w in zip(past.product_id, past.week_start)] == past.actual_units.tolist()
    ours, theirs = (past.forecast_units - past.actual_units).abs().sum(), (past.actual_units - repeat).abs().sum()
    assert ours <= 0.9 * theirs

    # Without the lines of the last two weeks, forecasts up to the first of them stay.
    start = sorted(past.week_start.unique())[2]
    earlier = lines.join(checkouts.where(F.col("placed_at") >= F.lit(start)).select("order_id"), "order_id", "left_anti")
    again = stock.demand_forecast(earlier, checkouts).toPandas()
    kept = lambda f: f[f.week_start <= start].sort_values(["week_start", "product_id"])[["week_start", "product_id", "forecast_units"]].values.tolist()
    assert kept(again) == kept(got)


def test_price_periods(spark):
    # The first entry is from before the span, the third repeats its price, the last lies beyond the span.
    prices = spark.createDataFrame([(1, 5, at(1), 100), (2, 5, at(4, 12), 200), (3, 5, at(5), 200), (4, 5, at(20), 1), (5, 6, at(3), 7)], PRICES)
    checkouts = spark.createDataFrame([(1, 1, at(2)), (2, 1, at(4, 12)), (3, 1, at(6))], CHECKOUTS)
    lines = spark.createDataFrame([(1, 5, 1, 0), (1, 5, 1, 0), (2, 5, 1, 0), (3, 5, 1, 0), (3, 5, 2, 0), (9, 5, 1, 0), (3, None, 3, 0)], LINES)
    assert [tuple(r) for r in stock.price_change_effect(lines, checkouts, prices).collect()] == [(5, at(4, 12), 100, 200, 1 / 2.5, 3 / 2.5)]


def test_walk_breaks_ties_by_name():
    orders = {"b": 4, "a": 4, "c": 2, "d": 1}
    assert [a for a, _ in stock.walk(orders, {("a", "c"): 1, ("a", "b"): 2, ("b", "d"): 1})] == ["a", "b", "d", "c"]
    assert stock.walk({}, {}) == []


def test_no_rows(spark):
    lines, checkouts, prices = (spark.createDataFrame([], s) for s in (LINES, CHECKOUTS, PRICES))
    headers = spark.createDataFrame([], "order_id bigint, user_id bigint")
    products = spark.createDataFrame([], "product_id bigint, aisle_id bigint, aisle string")
    for empty in (
        stock.price_change_effect(lines, checkouts, prices),
        stock.product_substitutes(lines, headers, products),
        stock.shelf_layout(lines, products),
        stock.demand_forecast(lines, checkouts),
    ):
        assert empty.count() == 0


def test_substitutes_shuffle_counts_not_each_customers_pairs(spark):
    # Customers 1 to 3 bought 1, 2 and 3 apart; customer 3 also had 1 and 2 in two orders. Product 9 is of another aisle.
    held = {10: [1, 9], 11: [2], 12: [3], 20: [1], 21: [2, 2], 22: [3], 30: [1, 2], 31: [2, 1], 32: [3]}
    lines = spark.createDataFrame([(o, p) for o, items in held.items() for p in items], "order_id bigint, product_id bigint")
    headers = spark.createDataFrame([(o, o // 10) for o in held] * 2, "order_id bigint, user_id bigint")
    products = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (9, 6)], "product_id bigint, aisle_id bigint")
    found = stock.product_substitutes(lines, headers, products, more_than=1)
    got = sorted(tuple(r) for r in found.collect())
    assert got == [(1, 1, 3, 3, 0), (1, 2, 2, 2, 1), (2, 1, 3, 3, 0), (2, 2, 1, 2, 1), (3, 1, 1, 3, 0), (3, 2, 2, 3, 0)]
    dealt = re.findall(r"hashpartitioning\(([^)]*), \d+\)", plan_of(found))
    assert not [keys for keys in dealt if "user_id" in keys and "product_id" in keys]
