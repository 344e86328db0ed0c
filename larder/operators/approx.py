"""Approximate answers with stated error bounds, computed in bounded memory.

* distinct buyers per product: HyperLogLog (``hll_sketch_agg``);
* cart-position quantiles: Greenwald-Khanna sketches (``percentile_approx``);
* the most frequent product pairs: a frequent-items sketch (``approx_top_k``).

All three aggregate map-side: each task keeps sketches of bounded size, and only
sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.basket import baskets, unordered_pairs

# 2**12 registers give a relative standard deviation of 1.6%. Sketches of
# products with few buyers stay small lists of values.
DISTINCT_LG_K = 12

# Quantile sketch accuracy: rank error at most 1/ACCURACY of the value count.
QUANTILE_ACCURACY = 10_000

# Pairs that the sketch tracks. It keeps them in a table of the next power of
# two above 4/3 of this; estimates are off by at most 3.5 / table size of all pairs (5e-5).
TRACKED_PAIRS = 49_000

# Two ids share one number: the first one times this, plus the second.
_FIRST_ID = 10**19


def distinct_buyers(items: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct customers per product that has lines."""
    return (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("buyers_estimate"))
    )


def cart_position_quantiles(items: DataFrame, products: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile cart position per department, with exact counts."""
    joined = items.where(F.col("add_to_cart_order").isNotNull()).join(
        products.select("product_id", "department"), "product_id", "inner"
    )
    out = joined.groupBy("department").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("add_to_cart_order", [0.5, 0.9], accuracy).alias("q"),
    )
    return out.select(
        "department", "lines", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def top_pairs(lines: DataFrame, n: int = 100, tracked: int = TRACKED_PAIRS) -> DataFrame:
    """The n pairs (A < B) found in most baskets by a sketch of ``tracked`` pairs. Ids must not be negative."""
    first = F.lit(str(_FIRST_ID)).cast("decimal(20,0)")
    pair = (F.col("product_id_A").cast("decimal(19,0)") * first + F.col("product_id_B").cast("decimal(19,0)")).cast("decimal(38,0)")
    pairs = unordered_pairs(baskets(lines)).select(pair.alias("pair"))
    top = pairs.agg(F.call_function("approx_top_k", "pair", F.lit(n), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top")).select(
        F.expr(f"item div {_FIRST_ID}").cast("bigint").alias("product_id_A"),
        (F.col("item") % first).cast("bigint").alias("product_id_B"),
        F.col("count").alias("count_estimate"),
    )
