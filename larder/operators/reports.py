"""Descriptive reports over the star schema.

Inputs are gold tables: ``items`` is the line fact (``fact_order_items``,
optionally with ``order_number``), ``orders`` the order fact or silver
orders, ``products`` the product dimension, ``slots`` the time slot
dimension and ``users`` the user dimension. A "unit" is one order line.

Line-grain inputs are pre-aggregated to product (or product and slot) grain
before joining a dimension, so the join and its shuffle carry at most one
row per product and map task however hot a product is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import ratio
from larder.functions.joins import top_k_per_group
from larder.operators.gold import segment


def _reorders() -> F.Column:
    return F.coalesce(F.sum("reordered"), F.lit(0)).cast("bigint")


def product_units(items: DataFrame, *by: str) -> DataFrame:
    """Units and reorders per non-NULL product (and extra keys ``by``)."""
    return (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id", *by)
        .agg(F.count("*").alias("units"), _reorders().alias("reorders"))
    )


def first_in_cart(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products most often placed first in the cart (ties: lower id)."""
    per_product = (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count_if(F.col("add_to_cart_order") == 1).alias("first_in_cart"), F.count("*").alias("units"))
        .where(F.col("first_in_cart") > 0)
    )
    top = per_product.orderBy(F.desc("first_in_cart"), F.asc("product_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("first_in_cart"), F.asc("product_id"))).cast("int")
    )
    names = products.select("product_id", "product_name")
    return ranked.join(names, "product_id", "left").select(
        "rank",
        "product_id",
        "product_name",
        "first_in_cart",
        "units",
        ratio("first_in_cart", "units").alias("first_in_cart_share"),
    )


def reorder_rate(items: DataFrame, products: DataFrame | None = None, level: str = "product_id") -> DataFrame:
    """Units, reorders and reorder rate by product, aisle or department.

    At aisle or department level, lines whose product is not in the
    catalogue are left out.
    """
    per_product = product_units(items)
    if level != "product_id":
        per_product = (
            per_product.join(products.select("product_id", level), "product_id", "inner")
            .groupBy(level)
            .agg(F.sum("units").cast("bigint").alias("units"), F.sum("reorders").cast("bigint").alias("reorders"))
        )
    return per_product.select(level, "units", "reorders", ratio("reorders", "units").alias("reorder_rate"))


def temporal_demand(orders: DataFrame, slots: DataFrame) -> DataFrame:
    """Orders per day type and day part, and per observed weekday of that type.

    Orders are counted per slot first (at most one row per slot leaves each
    map task), then labelled through the slot dimension.
    """
    per_slot = orders.groupBy("time_slot_id").agg(F.countDistinct("order_id").alias("orders"))
    # Slots are bounded by their key domain: at most 256 weekdays x 256 hours.
    labelled = per_slot.join(F.broadcast(slots), "time_slot_id")
    out = labelled.groupBy("day_type", "time_of_day_name").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.countDistinct("order_dow").alias("weekdays")
    )
    return out.withColumn("orders_per_weekday", ratio("orders", "weekdays"))


def units_by_category_and_time(
    items: DataFrame,
    products: DataFrame,
    slots: DataFrame,
    level: str = "department",
    by: str = "time_of_day_name",
    share_name: str = "share_of_department",
    with_reorders: bool = True,
) -> DataFrame:
    """Units, reorder rate and share of the category's units per category and time bucket."""
    per = product_units(items, "time_slot_id")
    # Slots are bounded by their key domain (at most 256 x 256), so they broadcast.
    joined = per.join(products.select("product_id", level), "product_id", "inner").join(
        F.broadcast(slots.select("time_slot_id", by)), "time_slot_id"
    )
    out = joined.groupBy(level, by).agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("reorders").cast("bigint").alias("reorders")
    )
    total = F.sum("units").over(Window.partitionBy(level))
    out = out.withColumn("reorder_rate", ratio("reorders", "units")).withColumn(share_name, ratio("units", total))
    cols = [level, by, "units"] + (["reorders"] if with_reorders else []) + ["reorder_rate", share_name]
    return out.select(*cols)


def executive_kpis(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row of headline figures; the mean gap is taken at order grain.

    The line figures are one aggregate embedded as a scalar subquery, so the
    two one-row aggregates combine without a join.
    """
    line_stats = items.agg(
        F.struct(
            F.count("*").alias("units"),
            F.countDistinct("product_id").alias("products"),
            F.countDistinct("order_id").alias("orders"),
            _reorders().alias("reorders"),
        )
    ).scalar()
    head = orders.agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("user_id").alias("total_users"),
        F.avg("days_since_prior_order").alias("avg_days_between_orders"),
    )
    return head.select(
        "total_orders",
        "total_users",
        line_stats["units"].alias("total_units"),
        line_stats["products"].alias("products_sold"),
        ratio(line_stats["units"], line_stats["orders"]).alias("units_per_order"),
        ratio(line_stats["reorders"], line_stats["units"]).alias("reorder_rate"),
        "avg_days_between_orders",
    )


def user_line_stats(items: DataFrame) -> DataFrame:
    return items.groupBy("user_id").agg(
        F.count("*").alias("units"),
        F.countDistinct("product_id").alias("distinct_products"),
        _reorders().alias("reorders"),
    )


def customer_360(users: DataFrame, items: DataFrame, keep_reorders: bool = False) -> DataFrame:
    """Every user of the dimension with their units, distinct products and reorder rate."""
    stats = user_line_stats(items)
    out = users.join(stats, "user_id", "left").select(
        *users.columns,
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("distinct_products", F.lit(0)).cast("bigint").alias("distinct_products"),
        F.coalesce("reorders", F.lit(0)).cast("bigint").alias("reorders"),
    )
    out = out.withColumn("reorder_rate", ratio("reorders", "units"))
    return out if keep_reorders else out.drop("reorders")


def segment_summary(users: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, orders, units, reorder rate and mean gap per frequency segment.

    The mean gap is over all order rows of a segment's users: per-user gap
    sums and counts are added up, not per-user means averaged.
    """
    c360 = customer_360(users, items, keep_reorders=True)
    gaps = orders.groupBy("user_id").agg(
        F.sum("days_since_prior_order").alias("gap_sum"), F.count("days_since_prior_order").alias("gap_count")
    )
    joined = c360.select("user_id", "user_segment", "total_lifetime_orders", "units", "reorders").join(
        gaps, "user_id", "left"
    )
    out = joined.groupBy("user_segment").agg(
        F.count("*").alias("users"),
        F.sum("total_lifetime_orders").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("reorders").cast("bigint").alias("reorders"),
        F.sum("gap_sum").alias("gap_sum"),
        F.sum("gap_count").alias("gap_count"),
    )
    return out.select(
        "user_segment",
        "users",
        "orders",
        "units",
        ratio("reorders", "units").alias("reorder_rate"),
        ratio("gap_sum", "gap_count").alias("avg_days_between_orders"),
    )


def lapsing_customers(orders: DataFrame, factor: float = 2.0) -> DataFrame:
    """Users whose latest gap is more than ``factor`` times their earlier mean gap.

    Partial aggregations and no window, so a customer with a huge share of
    all orders is combined map-side instead of landing in one task. Earlier gaps are summed on
    their own: taking the latest off a total would lose them beside a huge one.
    """
    gap = F.col("days_since_prior_order")
    per_number = orders.groupBy("user_id", "order_number").agg(
        F.count("*").alias("rows"),
        F.sum(gap).alias("gap_sum"),
        F.count(gap).alias("gap_count"),
    )
    latest = per_number.groupBy("user_id").agg(
        F.max_by(F.struct("order_number", "rows", "gap_sum", "gap_count"), "order_number").alias("latest")
    )
    before = F.col("order_number") < F.col("latest.order_number")
    per_user = per_number.join(latest, "user_id").groupBy("user_id").agg(
        F.first("latest").alias("latest"),
        F.sum(F.when(before, F.col("gap_sum"))).alias("earlier_sum"),
        F.coalesce(F.sum(F.when(before, F.col("gap_count"))), F.lit(0)).alias("earlier_count"),
    )
    earlier_sum, earlier_count = F.col("earlier_sum"), F.col("earlier_count")
    out = per_user.where(F.col("latest.rows") == 1).select(
        "user_id",
        F.col("latest.order_number").cast("int").alias("latest_order_number"),
        F.col("latest.gap_sum").alias("latest_gap"),
        F.when(earlier_count > 0, earlier_sum / earlier_count).alias("earlier_avg_gap"),
    )
    out = out.where(
        F.col("latest_gap").isNotNull()
        & F.col("earlier_avg_gap").isNotNull()
        & (F.col("latest_gap") > F.lit(factor) * F.col("earlier_avg_gap"))
    )
    return out.withColumn("ratio", ratio("latest_gap", "earlier_avg_gap"))


def best_sellers(items: DataFrame, products: DataFrame, level: str = "department", k: int = 5) -> DataFrame:
    """The k best-selling products of each category, with their share of it."""
    per_product = (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").alias("units"))
        .join(products.select("product_id", "product_name", level), "product_id", "inner")
    )
    totals = per_product.groupBy(level).agg(F.sum("units").alias("_total"))
    top = top_k_per_group(per_product, [level], [F.desc("units"), F.asc("product_id")], k)
    return top.join(totals, level).select(
        level,
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        "product_name",
        "units",
        ratio("units", "_total").alias(f"share_of_{level}"),
    )


def orders_per_time_slot(orders: DataFrame, slots: DataFrame) -> DataFrame:
    """Distinct orders in every observed slot and their share of all orders."""
    per_slot = orders.groupBy("time_slot_id").agg(F.countDistinct("order_id").alias("orders"))
    total = orders.select(F.countDistinct("order_id")).scalar()
    return slots.join(per_slot, "time_slot_id", "left").select(
        "time_slot_id",
        "order_dow",
        "order_hour_of_day",
        "day_type",
        "time_of_day_name",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        ratio(F.coalesce("orders", F.lit(0)), total).alias("share"),
    )


def reorder_rate_by_order_number(items: DataFrame) -> DataFrame:
    """Orders, units, basket size and reorder rate by order sequence number."""
    out = items.groupBy("order_number").agg(
        F.countDistinct("order_id").alias("orders"), F.count("*").alias("units"), _reorders().alias("reorders")
    )
    return out.select(
        "order_number",
        "orders",
        "units",
        ratio("units", "orders").alias("units_per_order"),
        ratio("reorders", "units").alias("reorder_rate"),
    )


def days_between_orders_distribution(orders: DataFrame) -> DataFrame:
    """Rows per parsed day gap (one NULL row for first and unparsable gaps)."""
    total = orders.select(F.count("*")).scalar()
    out = orders.groupBy(F.col("days_since_prior_order").alias("days")).agg(F.count("*").alias("orders"))
    return out.withColumn("share", ratio("orders", total))


def user_product_history(items: DataFrame) -> DataFrame:
    """Per (user, product): orders, lines, first and last order number, reorders.

    One line of each order and product stands for the order. Finding it takes a
    sort where the order's lines are, and no set of all lines in memory.
    """
    same = Window.partitionBy("order_id", "user_id", "product_id").orderBy("order_id")
    marked = items.where(F.col("product_id").isNotNull()).withColumn("_first", F.row_number().over(same) == 1)
    return marked.groupBy("user_id", "product_id").agg(
        F.count_if(F.col("_first") & F.col("order_id").isNotNull()).alias("orders"),
        F.count("*").alias("lines"),
        F.min("order_number").cast("int").alias("first_order_number"),
        F.max("order_number").cast("int").alias("last_order_number"),
        _reorders().alias("reorders"),
    )


def department_share_by_segment(items: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Share of each segment's units going to each department.

    Lines are reduced to (user, product) grain before the user join, and to
    (segment, product) before the catalogue join.
    """
    per_user_product = items.where(F.col("product_id").isNotNull()).groupBy("user_id", "product_id").agg(
        F.count("*").alias("units")
    )
    per_segment_product = (
        per_user_product.join(users.select("user_id", "user_segment"), "user_id")
        .groupBy("user_segment", "product_id")
        .agg(F.sum("units").alias("units"))
    )
    out = (
        per_segment_product.join(products.select("product_id", "department"), "product_id", "inner")
        .groupBy("user_segment", "department")
        .agg(F.sum("units").cast("bigint").alias("units"))
    )
    return out.withColumn("share_of_segment", ratio("units", F.sum("units").over(Window.partitionBy("user_segment"))))
