"""Gold layer: the star schema of products, time slots, users and orders.

Inputs are silver tables (see ``larder.operators.silver``). The current
schema has four dimensions and two facts kept at header and line grain, so
order measures are never counted once per line. The earlier schema
(``*_v1``) is kept as named variants: a wider line fact, fewer user columns
and a Sunday-Monday weekend.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import (
    ORDER_CATEGORIES,
    WEEKEND_DAYS,
    WEEKEND_DAYS_V1,
    cut,
    day_type,
    order_category_id,
    time_of_day_name,
    time_slot_id,
)
from larder.functions.joins import broadcast_if_small, fail_on_key_violation

# Frequency segments of a customer by distinct orders placed.
HIGH_FREQUENCY_ORDERS = 10
MEDIUM_FREQUENCY_ORDERS = 5


def dim_products(
    products: DataFrame,
    departments: DataFrame,
    aisles: DataFrame,
    fill: str | None = "Unknown",
    name_length: int | None = 100,
    check_key: bool = True,
    lookups_small: bool | None = None,
) -> DataFrame:
    """Catalogue flattened with department and aisle names.

    Lookups are left joins on id; they are broadcast once their size is
    proven small (``lookups_small``, or a bounded row count when None).
    Unmatched or NULL names become ``fill`` and are cut to ``name_length``
    characters (the earlier schema uses neither).
    """
    dep = departments.select("department_id", "department")
    ais = aisles.select("aisle_id", "aisle")
    if lookups_small is None:
        dep, ais = broadcast_if_small(dep), broadcast_if_small(ais)
    elif lookups_small:
        dep, ais = F.broadcast(dep), F.broadcast(ais)
    joined = (
        products.select("product_id", "product_name", "aisle_id", "department_id")
        .join(dep, "department_id", "left")
        .join(ais, "aisle_id", "left")
    )

    def label(c: str):
        out = F.col(c)
        if fill is not None:
            out = F.coalesce(out, F.lit(fill))
        if name_length is not None:
            out = cut(out, name_length)
        return out.alias(c)

    out = joined.select("product_id", "product_name", label("department"), label("aisle"))
    return fail_on_key_violation(out, ["product_id"], "dim_products") if check_key else out


def dim_products_v1(
    products: DataFrame, departments: DataFrame, aisles: DataFrame, lookups_small: bool | None = None
) -> DataFrame:
    return dim_products(
        products, departments, aisles, fill=None, name_length=None, check_key=False, lookups_small=lookups_small
    )


def dim_time_slot(orders: DataFrame, weekend_days: Iterable[int] = WEEKEND_DAYS) -> DataFrame:
    """One row per observed (weekday, hour), labelled by day type and day part.

    Distinct comes before labelling, so the shuffle carries at most one row
    per slot and map task. NULL weekdays or hours and colliding keys fail.
    """
    slots = orders.select("order_dow", "order_hour_of_day").distinct()
    labelled = slots.select(
        time_slot_id().alias("time_slot_id"),
        F.col("order_dow").cast("smallint").alias("order_dow"),
        F.col("order_hour_of_day").cast("smallint").alias("order_hour_of_day"),
        day_type("order_dow", weekend_days).alias("day_type"),
        time_of_day_name().alias("time_of_day_name"),
    )
    return fail_on_key_violation(labelled, ["time_slot_id"], "dim_time_slot")


def dim_time_slot_v1(orders: DataFrame) -> DataFrame:
    return dim_time_slot(orders, WEEKEND_DAYS_V1)


def segment(total_orders: str = "total_lifetime_orders", high: int = HIGH_FREQUENCY_ORDERS, medium: int = MEDIUM_FREQUENCY_ORDERS):
    c = F.col(total_orders)
    return (
        F.when(c >= high, F.lit("High Frequency"))
        .when(c >= medium, F.lit("Medium Frequency"))
        .otherwise(F.lit("Low Frequency"))
    )


def dim_users(orders: DataFrame, high: int = HIGH_FREQUENCY_ORDERS, medium: int = MEDIUM_FREQUENCY_ORDERS) -> DataFrame:
    """Per customer: distinct orders, highest sequence and day-gap statistics.

    Orders of every eval_set count. Gap statistics are over rows, so a
    repeated header row counts twice, as in the source tables. One shuffle
    by user: the distinct count is planned as a partial aggregate on
    (user, order) feeding the per-user merge.
    """
    gap = F.col("days_since_prior_order")
    users = orders.groupBy("user_id").agg(
        F.countDistinct("order_id").alias("total_lifetime_orders"),
        F.max("order_number").cast("int").alias("max_order_sequence"),
        F.avg(gap).alias("avg_days_between_orders"),
        F.min(gap).cast("double").alias("min_days_between_orders"),
        F.max(gap).cast("double").alias("max_days_between_orders"),
        F.count(gap).alias("orders_with_gap_data"),
    )
    return users.withColumn("user_segment", segment(high=high, medium=medium))


def dim_users_v1(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(
        F.countDistinct("order_id").alias("total_lifetime_orders"),
        F.max("order_number").cast("int").alias("max_order_sequence"),
    )


def dim_order_category(spark: SparkSession) -> DataFrame:
    rows = [(cid, name) for cid, name, _ in ORDER_CATEGORIES]
    return spark.createDataFrame(rows, "order_category_id smallint, order_category_name string")


def fact_orders(orders: DataFrame, check_key: bool = True) -> DataFrame:
    """One row per order with its slot key and category; keys must be unique."""
    out = orders.select(
        "order_id",
        "user_id",
        time_slot_id().alias("time_slot_id"),
        order_category_id("eval_set").alias("order_category_id"),
        F.col("order_number").cast("int").alias("order_number"),
        F.col("days_since_prior_order").cast("double").alias("days_since_prior_order"),
    )
    return fail_on_key_violation(out, ["order_id"], "fact_orders") if check_key else out


def _line_columns(order_products: DataFrame) -> DataFrame:
    return order_products.select("order_id", "product_id", "add_to_cart_order", "reordered")


def fact_order_items(order_products: DataFrame, orders: DataFrame, check_key: bool = True) -> DataFrame:
    """Each line with the user and slot keys of its order (inner equi-join).

    Orphan lines and NULL orders drop out; repeated lines stay. The header
    key check is a window on order_id, which shares the join's hash
    partitioning, so it adds no shuffle. At scale this is a sort-merge join
    on order_id, a key without hot values (an order holds at most a few
    hundred lines).
    """
    heads = orders.select("order_id", "user_id", time_slot_id().alias("time_slot_id"))
    if check_key:
        heads = fail_on_key_violation(heads, ["order_id"], "order_headers")
    return _line_columns(order_products).join(heads, "order_id", "inner").select(
        "order_id", "user_id", "time_slot_id", "product_id", "add_to_cart_order", "reordered"
    )


def fact_order_items_v1(order_products: DataFrame, orders: DataFrame) -> DataFrame:
    heads = orders.select(
        "order_id",
        "user_id",
        time_slot_id().alias("time_slot_id"),
        "eval_set",
        "order_number",
        "days_since_prior_order",
    )
    return _line_columns(order_products).join(heads, "order_id", "inner").select(
        "order_id",
        "user_id",
        "product_id",
        "time_slot_id",
        "eval_set",
        F.col("order_number").cast("int").alias("order_number"),
        F.col("days_since_prior_order").cast("double").alias("days_since_prior_order"),
        "add_to_cart_order",
        "reordered",
    )
