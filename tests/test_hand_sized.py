"""Exact answers on a hand-sized set of tables with NULLs, repeats, orphans and boundaries."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from larder.operators import basket, gold, reports, silver
from larder.plans import analysis, star
from larder.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 5, 2, 0)

PRODUCTS = [
    (10, "Apple", 1, 1),
    (20, "Pear", 1, 9),
    (30, '12" pan, big', 9, 1),
    (40, "Crème", None, None),
]
# order_id, user_id, eval_set, order_number, dow, hour, gap
ORDERS = [
    (1, 1, "prior", 1, 0, 5, ""),
    (2, 1, "prior", 2, 1, 6, "7.0"),
    (3, 1, "train", 3, 6, 11, "14.0"),
    (4, 2, "prior", 1, 2, 12, "nan"),
    (5, 2, "test", 2, 3, 17, "30.0"),
    (6, 3, "other", 1, 4, 18, "abc"),
    (7, 4, "prior", 1, 5, 22, None),
    (8, 4, "train", 2, 5, 23, "0.0"),
]
# order 2 repeats product 20; order 99 has no header
PRIOR = [
    (1, 10, 1, 0),
    (1, 20, 2, 0),
    (2, 10, 1, 1),
    (2, 20, 2, 1),
    (2, 20, 3, 1),
    (2, 30, 4, 0),
    (4, 30, 1, 0),
    (7, 40, 1, 0),
    (99, 10, 1, 0),
    (99, 20, 2, 0),
]
TRAIN = [(3, 20, 1, 1), (3, 10, 2, 1), (8, 40, 1, 1), (8, 10, 2, 0)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("hand_sized")

    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(out / f"{name}.parquet"))

    write("aisles", [(1, "fruit")])
    write("departments", [(1, "produce")])
    write("products", PRODUCTS)
    write("order_headers", [(*r, T0) for r in ORDERS])
    write("order_products__prior", [(*r, T0) for r in PRIOR])
    write("order_products__train", [(*r, T0) for r in TRAIN])
    return str(out)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_unparsable_gaps_are_null(spark, folder):
    got = dict(rows(star.silver_orders(spark, folder), "order_id", "days_since_prior_order"))
    assert [k for k, v in got.items() if v is None] == [1, 4, 6, 7]
    assert got[2] == 7.0 and got[8] == 0.0


def test_silver_lines_keep_every_row(spark, folder):
    assert star.silver_order_products(spark, folder).count() == 14


def test_dim_products_fills_unknown(spark, folder):
    got = rows(star.dim_products(spark, folder), "product_id", "department", "aisle")
    assert got == [(10, "produce", "fruit"), (20, "Unknown", "fruit"), (30, "produce", "Unknown"), (40, "Unknown", "Unknown")]
    v1 = rows(star.dim_products_v1(spark, folder), "product_id", "department", "aisle")
    assert v1 == [(10, "produce", "fruit"), (20, None, "fruit"), (30, "produce", None), (40, None, None)]


def test_time_slots_and_weekends(spark, folder):
    got = rows(star.dim_time_slot(spark, folder), "time_slot_id", "time_of_day_name", "day_type")
    assert got == [
        (5, "Night", "Weekend"),
        (106, "Morning", "Weekday"),
        (212, "Afternoon", "Weekday"),
        (317, "Afternoon", "Weekday"),
        (418, "Evening", "Weekday"),
        (522, "Evening", "Weekday"),
        (523, "Night", "Weekday"),
        (611, "Morning", "Weekend"),
    ]
    weekend_v1 = [r[0] for r in rows(star.dim_time_slot_v1(spark, folder), "time_slot_id", "day_type") if r[1] == "Weekend"]
    assert weekend_v1 == [5, 106]


def test_dim_users(spark, folder):
    got = rows(
        star.dim_users(spark, folder),
        "user_id",
        "total_lifetime_orders",
        "max_order_sequence",
        "avg_days_between_orders",
        "min_days_between_orders",
        "max_days_between_orders",
        "orders_with_gap_data",
        "user_segment",
    )
    low = "Low Frequency"
    assert got == [
        (1, 2 + 1, 3, 10.5, 7.0, 14.0, 2, low),
        (2, 2, 2, 30.0, 30.0, 30.0, 1, low),
        (3, 1, 1, None, None, None, 0, low),
        (4, 2, 2, 0.0, 0.0, 0.0, 1, low),
    ]


def test_order_categories(spark, folder):
    got = rows(star.fact_orders(spark, folder), "order_id", "order_category_id")
    assert [c for _, c in got] == [1, 1, 2, 1, 3, 0, 1, 2]


def test_line_fact_drops_orphans_keeps_repeats(spark, folder):
    items = star.fact_order_items(spark, folder)
    assert items.count() == 12
    assert items.select("order_id").distinct().count() == 6
    assert items.where("reordered = 1").count() == 6


def test_pairs_both_directions(spark, folder):
    lines = analysis.Warehouse(spark, folder).lines
    got = rows(basket.product_pairs(lines, 0), "product_id_A", "product_id_B", "items_bought_together")
    assert got == [
        (10, 20, 4),
        (10, 30, 1),
        (10, 40, 1),
        (20, 10, 4),
        (20, 30, 1),
        (30, 10, 1),
        (30, 20, 1),
        (40, 10, 1),
    ]
    assert basket.product_pairs(lines, 3).count() == 2
    assert basket.product_pairs(lines, 4).count() == 0


def test_companion_lookup_by_name(spark, folder):
    got = analysis.companion_lookup(spark, folder, name="apple  ", more_than=0).collect()
    assert [(r[0], r[1]) for r in got] == [("Pear", 4), ('12" pan, big', 1), ("Crème", 1)]
    assert analysis.companion_lookup(spark, folder, name="Banana", more_than=0).count() == 0


def test_mean_gap_is_taken_at_order_grain(spark, folder):
    kpis = analysis.executive_kpis(spark, folder).first()
    assert kpis["avg_days_between_orders"] == pytest.approx(12.75)


def test_rule_measures(spark, folder):
    lines = analysis.Warehouse(spark, folder).lines
    r = basket.association_rules(lines, 0).where("product_id_A = 10 and product_id_B = 20").first()
    assert r["support"] == pytest.approx(4 / 7)
    assert r["confidence"] == pytest.approx(4 / 5)
    assert r["lift"] == pytest.approx(1.4)


def test_frequency_segments_at_boundaries(spark):
    counts = [(u, n) for u, n in [(1, 4), (2, 5), (3, 9), (4, 10)]]
    orders = spark.createDataFrame(
        [(u * 100 + i, u, i + 1, None) for u, n in counts for i in range(n)],
        "order_id bigint, user_id bigint, order_number int, days_since_prior_order double",
    )
    got = rows(gold.dim_users(orders), "user_id", "user_segment")
    assert [s for _, s in got] == ["Low Frequency", "Medium Frequency", "Medium Frequency", "High Frequency"]


def test_pair_threshold_is_strict(spark):
    # products 1 and 2 share 10 orders, 1 and 3 share 11
    rows_ = [(o, 1) for o in range(11)] + [(o, 2) for o in range(10)] + [(o, 3) for o in range(11)]
    lines = spark.createDataFrame(rows_, "order_id bigint, product_id bigint")
    got = rows(basket.product_pairs(lines, 10), "product_id_A", "product_id_B")
    assert (1, 2) not in got and (1, 3) in got and (3, 1) in got


def test_null_keys_make_no_pairs(spark):
    lines = spark.createDataFrame(
        [(None, 1), (None, 2), (5, None), (5, 1)], "order_id bigint, product_id bigint"
    )
    assert basket.product_pairs(lines, 0).count() == 0


def test_long_names_are_cut(spark):
    products = spark.createDataFrame([(1, "x", 1, 1)], SCHEMAS["products"])
    aisles = spark.createDataFrame([(1, "a" * 300)], SCHEMAS["aisles"])
    departments = spark.createDataFrame([(1, "ü" * 300)], SCHEMAS["departments"])
    s_a = silver.clean_aisles(aisles)
    assert len(s_a.first()["aisle"]) == 255
    dim = gold.dim_products(silver.clean_products(products), silver.clean_departments(departments), s_a).first()
    assert len(dim["aisle"]) == 100 and dim["department"] == "ü" * 100


def test_weekday_out_of_byte_range_fails(spark):
    bad = spark.createDataFrame([(1, 1, "prior", 1, 256, 1, None, T0)], SCHEMAS["order_headers"])
    with pytest.raises(Exception, match="outside 0..255"):
        silver.clean_orders(bad).collect()


def test_lapsing_customers(spark):
    orders = spark.createDataFrame(
        [(1, 1, 1, None), (2, 1, 2, 5.0), (3, 1, 3, 7.0), (4, 1, 4, 20.0), (5, 2, 1, None), (6, 2, 2, 10.0), (7, 2, 3, 12.0)],
        "order_id bigint, user_id bigint, order_number int, days_since_prior_order double",
    )
    got = reports.lapsing_customers(orders).collect()
    assert [(r["user_id"], r["earlier_avg_gap"], r["ratio"]) for r in got] == [(1, 6.0, pytest.approx(20 / 6))]


def test_huge_latest_gap_keeps_the_earlier_mean(spark):
    orders = spark.createDataFrame([(1, 1, 1, 7.0), (2, 1, 2, 1e17)], "order_id bigint, user_id bigint, order_number int, days_since_prior_order double")
    assert [r["earlier_avg_gap"] for r in reports.lapsing_customers(orders).collect()] == [7.0]


def test_order_category_names(spark):
    from larder.operators.gold import dim_order_category

    assert [tuple(r) for r in dim_order_category(spark).orderBy("order_category_id").collect()] == [
        (0, "Unknown"), (1, "Historical Order (Prior)"), (2, "Latest Order (Train)"), (3, "Prediction Target (Test)"),
    ]


def test_mirror_keeps_other_columns(spark):
    df = spark.createDataFrame([(1, 2, 7)], "product_id_A bigint, product_id_B bigint, n bigint")
    assert rows(basket.mirror(df), "product_id_A", "product_id_B", "n") == [(1, 2, 7), (2, 1, 7)]


def test_orders_per_slot_shares_sum_to_one(spark, folder):
    total = analysis.orders_per_time_slot(spark, folder).agg(F.sum("share")).first()[0]
    assert total == pytest.approx(1.0)


def test_huge_baskets_are_split_without_changing_counts(spark):
    rows = [(1, p) for p in range(1, 40)] + [(2, p) for p in range(3, 30, 2)] + [(3, 5)]
    lines = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    b = basket.baskets(lines)
    split = sorted(tuple(r) for r in basket.unordered_pairs(b, chunk=4).collect())
    whole = sorted(tuple(r) for r in basket.unordered_pairs(b, chunk=1000).collect())
    assert split == whole and len(whole) == 39 * 38 // 2 + 14 * 13 // 2


def test_product_history_counts_an_order_once_without_gathering_its_lines(spark):
    lines = [(1, 7, 1, 5, 0), (1, 7, 1, 5, 1), (2, 7, 2, 5, 1), (2, 7, 2, None, 1), (3, 8, 1, 5, None)]
    items = spark.createDataFrame(lines, "order_id bigint, user_id bigint, order_number int, product_id bigint, reordered smallint")
    history = reports.user_product_history(items)
    got = rows(history, "user_id", "product_id", "orders", "lines", "first_order_number", "last_order_number", "reorders")
    assert got == [(7, 5, 2, 3, 1, 2, 2), (8, 5, 1, 1, 1, 1, 0)]
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", history._jdf.queryExecution().toString())
    assert keys and not any("order_id" in k for k in keys)
