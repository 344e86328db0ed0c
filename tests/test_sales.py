"""Money and time jobs on hand-built rows, where plain SQL cannot state the result or the tables lack a case."""

from __future__ import annotations

import datetime as dt
import random

from larder.functions.joins import hot_key_side
from larder.operators import sales

LINES = "order_id bigint, product_id bigint, add_to_cart_order int, reordered smallint"
CHECKOUTS = "order_id bigint, user_id bigint, placed_at timestamp_ntz"
PRICES = "price_id bigint, product_id bigint, valid_from timestamp_ntz, price_cents bigint"


def at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


def test_bundles_equal_a_walk_through_all_pairs(spark):
    r = random.Random(2)
    for size, top in ((0, 1), (40, 3), (300, 1000), (300, 4)):
        pairs = {tuple(sorted(r.sample(range(60), 2))) for _ in range(size)} | ({(0, b) for b in range(1, 50)} if size else set())
        rows = [(a, b, r.randint(1, top)) for a, b in sorted(pairs)]
        used, expected = set(), []
        for a, b, n in sorted(rows, key=lambda p: (-p[2], p[0], p[1])):
            if not {a, b} & used:
                used |= {a, b}
                expected.append((a, b, n))
        got = sales.promotion_bundles(spark.createDataFrame(rows, "product_id_A bigint, product_id_B bigint, items_bought_together bigint"))
        assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_price_in_force(spark):
    lines = spark.createDataFrame([(1, 5, 1, 0), (1, 5, 1, 0), (2, 5, 1, None), (3, 5, 1, 0), (4, 6, 1, 0), (None, 5, 1, 0), (1, None, 2, 0)], LINES)
    checkouts = spark.createDataFrame([(1, 1, at(2)), (2, 1, at(5)), (4, 2, at(5))], CHECKOUTS)
    prices = spark.createDataFrame([(1, 5, at(2), 100), (2, 5, at(5), 200), (3, 5, at(5), 150), (4, 6, at(6), 10)], PRICES)
    got = sales.priced_lines(lines, checkouts, prices).select("order_id", "product_id", "price_cents").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 5, 100), (2, 5, 150), (3, 5, None), (4, 6, None), (1, None, None)], key=str)


def test_values_at_places_are_exact(spark):
    r = random.Random(4)
    for values in ([7], [3] * 50, [r.randint(-1000, 10**9) for _ in range(3000)], [r.randint(0, 5) for _ in range(500)]):
        places = sorted({1, -(-len(values) // 5), len(values) // 2 or 1, len(values)})
        found = sales.smallest_at(spark.createDataFrame([(v,) for v in values], "v bigint"), "v", places)
        assert found == [sorted(values)[k - 1] for k in places]


def test_no_checkouts(spark):
    lines, checkouts, prices = (spark.createDataFrame([], s) for s in (LINES, CHECKOUTS, PRICES))
    priced = sales.priced_lines(lines, checkouts, prices)
    for empty in (
        priced,
        sales.customer_value_scores(priced, checkouts),
        sales.purchasing_trend(priced, checkouts),
        sales.weekly_cohort_retention(checkouts),
        sales.replenishment_due(lines, checkouts),
    ):
        assert empty.count() == 0


def test_hot_key_is_split_when_the_other_side_is_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        many = spark.range(0, 200_000, 1, 8).selectExpr("if(id % 2 = 0, 4, id) as key", "id")
        side = spark.range(1000).selectExpr("id as key").groupBy("key").count()
        joined = many.join(hot_key_side(side, max_rows=10), "key").select("id", "count")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() > 100_000
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
