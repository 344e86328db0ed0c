"""Approximate, itemset and graph jobs checked against brute force on the same rows."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators import approx, basket, graph
from larder.plans import analysis
from larder.plans.model import Warehouse
from tests.test_plans import plan_of


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def baskets_py(spark, small):
    lines = Warehouse(spark, small).lines.where("order_id is not null and product_id is not null")
    out = defaultdict(set)
    for r in lines.select("order_id", "product_id").collect():
        out[r[0]].add(r[1])
    return out


def test_distinct_buyers_within_bounds(spark, small):
    items = Warehouse(spark, small).fact_order_items
    exact = {r[0]: r[1] for r in items.where("product_id is not null").groupBy("product_id").agg(F.countDistinct("user_id")).collect()}
    est = {r[0]: r[1] for r in approx.distinct_buyers(items).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[p] - exact[p]) / exact[p] for p in exact]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert min(est.values()) > 0


def test_cart_position_quantiles_rank_error(spark, small):
    wh = Warehouse(spark, small)
    got = approx.cart_position_quantiles(wh.fact_order_items, wh.dim_products).collect()
    values = defaultdict(list)
    joined = wh.fact_order_items.where("add_to_cart_order is not null").join(wh.dim_products, "product_id")
    for r in joined.select("department", "add_to_cart_order").collect():
        values[r[0]].append(r[1])
    for r in got:
        v = np.sort(np.array(values[r["department"]]))
        n = len(v)
        assert r["lines"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            # with tied values, v covers every rank from (values below v) + 1 to (values at most v)
            low, high = np.searchsorted(v, est, side="left"), np.searchsorted(v, est, side="right")
            assert low - 0.01 * n <= q * n <= high + 0.01 * n


def test_top_pairs_within_bounds(spark, small, baskets_py):
    exact = Counter()
    for items in baskets_py.values():
        for a, b in itertools.combinations(sorted(items), 2):
            exact[(a, b)] += 1
    total = sum(exact.values())
    got = {(r[0], r[1]): r[2] for r in analysis.approx_top_pairs(spark, small).collect()}
    assert len(got) <= 100
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= 0.0001 * total
    hundredth = sorted(exact.values(), reverse=True)[99]
    must = [p for p, c in exact.items() if c > hundredth + 0.0002 * total]
    assert all(p in got for p in must)


def test_top_pairs_with_a_small_sketch_stay_within_its_bound(spark, small, baskets_py):
    exact = Counter()
    for items in baskets_py.values():
        for a, b in itertools.combinations(sorted(items), 2):
            exact[(a, b)] += 1
    total = sum(exact.values())
    got = {(r[0], r[1]): r[2] for r in approx.top_pairs(Warehouse(spark, small).lines, 50, 700).collect()}
    assert len(got) <= 50
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= 3.5 / 1024 * total


def test_top_pairs_of_large_ids_and_of_no_baskets(spark):
    big = 2**63 - 1
    lines = spark.createDataFrame([(o, p) for o in range(3) for p in (0, big - 1, big)][:-1], "order_id bigint, product_id bigint")
    got = {(r[0], r[1]): r[2] for r in approx.top_pairs(lines).collect()}
    assert got == {(0, big - 1): 3, (0, big): 2, (big - 1, big): 2}
    assert approx.top_pairs(lines.limit(0)).count() == 0


def test_frequent_itemsets_match_brute_force(spark, small, baskets_py):
    n = len(baskets_py)
    min_support = 0.05
    need = min_support * n
    got = {tuple(r["items"]): r["baskets"] for r in analysis.frequent_itemsets(spark, small, min_support).collect()}
    item_counts = Counter(p for items in baskets_py.values() for p in items)
    frequent_items = sorted(p for p, c in item_counts.items() if c >= need)
    expected = {}
    for size in range(1, 4):
        for combo in itertools.combinations(frequent_items, size):
            c = sum(1 for items in baskets_py.values() if set(combo) <= items)
            if c >= need:
                expected[combo] = c
    assert {k: v for k, v in got.items() if len(k) <= 3} == expected
    assert all(len(k) <= 3 for k in got) or max(len(k) for k in got) > 3


def test_frequent_itemsets_of_many_equal_baskets(spark):
    """Sets of any size come with their counts, and the result is read from them, not from the baskets again."""
    held = [[1, 2, 3, 4]] * 6 + [[2, 4, 9]] * 3 + [[7]]
    lines = spark.createDataFrame([(o, p) for o, items in enumerate(held) for p in items * 2] + [(None, 1), (3, None)], "order_id bigint, product_id bigint")
    found = basket.frequent_itemsets(lines, 0.5)
    assert "Exchange" not in plan_of(found)
    got = {tuple(r["items"]): (r["size"], r["baskets"], r["support"]) for r in found.collect()}
    subsets = [c for size in range(1, 5) for c in itertools.combinations([1, 2, 3, 4], size)]
    assert got == {c: (len(c), n, n / 10) for c in subsets for n in [9 if set(c) <= {2, 4} else 6]}
    assert basket.frequent_itemsets(lines.limit(0), 0.5).count() == 0


def test_product_triples_match_brute_force(spark, small, baskets_py):
    exact = Counter()
    for items in baskets_py.values():
        for t in itertools.combinations(sorted(items), 3):
            exact[t] += 1
    expected = {t: c for t, c in exact.items() if c > 2}
    got = {(r[0], r[1], r[2]): r[3] for r in basket.product_triples(Warehouse(spark, small).lines, 2).collect()}
    assert got == expected


def test_product_triples_shuffle_lists_not_pairs(spark):
    rng = random.Random(4)
    # Product 0 is in every basket; one basket is large enough to be cut into pieces.
    held = {o: {0, *(int(40 * rng.random() ** 3) for _ in range(8))} for o in range(300)} | {300: set(range(1100))}
    lines = spark.createDataFrame([(o, p) for o, items in held.items() for p in items], "order_id bigint, product_id bigint")
    found = basket.product_triples(lines, 3)
    want = Counter(t for o, items in held.items() for t in itertools.combinations(sorted(p for p in items if p < 40), 3))
    assert {tuple(r)[:3]: r[3] for r in found.collect()} == {t: n for t, n in want.items() if n > 3}
    dealt = set(re.findall(r"hashpartitioning\(([^)]*), \d+\)", plan_of(found)))
    by = {tuple(re.sub(r"#\w+", "", k).split(", ")) for k in dealt}
    assert by <= {("order_id",), ("product_id",), ("first",), ("order_id", "_lo")}


def test_long_chain_is_one_component(spark):
    ids = list(range(300))
    random.Random(1).shuffle(ids)
    edges = [*zip(ids, ids[1:]), (1000, 1001), (1002, 1001), (1003, 1003), (None, 5)]
    got = {r["node"]: r["component"] for r in graph.connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert got == {**dict.fromkeys(range(300), 0), 1000: 1000, 1001: 1000, 1002: 1000, 1003: 1003}


def test_connected_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (10, 11), (4, 3), (20, 21), (21, 22), (22, 23)], "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, 20: 20, 21: 20, 22: 20, 23: 20}


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 1, 3.0), (2, 3, 1.0), (3, 2, 1.0), (1, 3, 2.0), (3, 1, 2.0), (3, 4, 5.0), (4, 3, 5.0)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    got = {r["node"]: r["score"] for r in graph.pagerank(df).collect()}
    nodes = [1, 2, 3, 4]
    w = np.zeros((4, 4))
    for a, b, x in edges:
        w[a - 1, b - 1] = x
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(4, 0.25)
    for _ in range(500):
        r = 0.15 / 4 + 0.85 * r @ p
    assert sum(got.values()) == pytest.approx(1.0)
    for i, node in enumerate(nodes):
        assert got[node] == pytest.approx(r[i], abs=1e-8)


def test_communities_are_components_of_strong_links(spark, small):
    rules = analysis.association_rules(spark, small, 2)
    strong = {(r[0], r[1]) for r in rules.where("lift > 1.5").select("product_id_A", "product_id_B").collect()}
    comps = graph.connected_components(spark.createDataFrame(sorted(strong), "src bigint, dst bigint"))
    got = {r["node"]: r["component"] for r in comps.collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in strong:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in got}
