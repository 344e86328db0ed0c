"""Streams and incremental upserts over small delivery files built by the test."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.operators import approx, basket
from larder.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 1, 5, 2, 0)


def drop(spark, root, table, rows, day: int):
    """Write one delivery file of ``table`` for drop day ``day``."""
    path = os.path.join(root, f"d{day:03d}", table)
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(path)


def header(order_id, user_id, day, dow=1, hour=9, gap="7.0", eval_set="prior", number=1):
    return (order_id, user_id, eval_set, number, dow, hour, gap, DAY + dt.timedelta(days=day))


def line(order_id, product_id, day, reordered=0, pos=1):
    return (order_id, product_id, pos, reordered, DAY + dt.timedelta(days=day))


baskets_strategy = st.lists(
    st.tuples(st.integers(1, 12), st.integers(1, 8)), min_size=0, max_size=60
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=baskets_strategy, more_than=st.integers(0, 3))
def test_pairs_equal_brute_force(spark, rows, more_than):
    sets: dict[int, set[int]] = {}
    for o, p in rows:
        sets.setdefault(o, set()).add(p)
    exact = Counter()
    for items in sets.values():
        for a, b in itertools.permutations(items, 2):
            exact[(a, b)] += 1
    expected = sorted((a, b, c) for (a, b), c in exact.items() if c > more_than)
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    got = sorted(tuple(r) for r in basket.product_pairs(df, more_than).collect())
    assert got == expected


def test_approx_pairs_fed_from_the_basket_stream_match_pair_counts(spark):
    rows = [(o, p) for o in range(30) for p in range(1, 6) if (o + p) % 3]
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    exact = {(r[0], r[1]): r[2] for r in basket.pair_counts(basket.baskets(df), None).collect()}
    got = {(r[0], r[1]): r[2] for r in approx.top_pairs(df, 100).collect()}
    assert got == exact
