"""The warehouse model of one folder of delivered tables, built lazily.

``Warehouse(spark, folder)`` exposes silver and gold tables as DataFrames
composed from the operators; nothing runs until a job writes or collects a
result, so each query gets one Catalyst plan with only the columns and
filters it needs pushed to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.joins import BROADCAST_MAX_ROWS, fail_on_key_violation
from larder.operators import gold, silver
from larder.sources.tables import load, with_archive_name


class Warehouse:
    def __init__(self, spark: SparkSession, folder: str, load_time: dt.datetime | None = None):
        self.spark = spark
        self.folder = folder
        self.load_time = load_time
        self.raw = load(spark, folder)

    # silver -----------------------------------------------------------------
    @cached_property
    def aisles(self) -> DataFrame:
        return silver.clean_aisles(self.raw.aisles, self.load_time)

    @cached_property
    def departments(self) -> DataFrame:
        return silver.clean_departments(self.raw.departments, self.load_time)

    @cached_property
    def products(self) -> DataFrame:
        return silver.clean_products(self.raw.products, self.load_time)

    @cached_property
    def orders(self) -> DataFrame:
        return silver.clean_orders(self.raw.order_headers, self.load_time)

    @cached_property
    def order_products(self) -> DataFrame:
        return silver.clean_order_products(
            with_archive_name(self.raw.prior, "order_products__prior"),
            with_archive_name(self.raw.train, "order_products__train"),
            self.load_time,
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Typed lines of both tables, without audit columns (for analytics)."""
        cols = ["order_id", "product_id", "add_to_cart_order", "reordered"]
        return self.raw.prior.select(*cols).unionByName(self.raw.train.select(*cols))

    # gold -------------------------------------------------------------------
    @cached_property
    def lookups_small(self) -> bool:
        """Aisles and departments proven small enough to broadcast (footer row counts)."""
        bound = BROADCAST_MAX_ROWS
        return self.raw.rows_at_most("aisles", bound) and self.raw.rows_at_most("departments", bound)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.products, self.departments, self.aisles, lookups_small=self.lookups_small or None)

    @cached_property
    def dim_products_v1(self) -> DataFrame:
        return gold.dim_products_v1(self.products, self.departments, self.aisles, lookups_small=self.lookups_small or None)

    @cached_property
    def dim_time_slot(self) -> DataFrame:
        return gold.dim_time_slot(self.orders)

    @cached_property
    def dim_time_slot_v1(self) -> DataFrame:
        return gold.dim_time_slot_v1(self.orders)

    @cached_property
    def dim_users(self) -> DataFrame:
        return gold.dim_users(self.orders)

    @cached_property
    def dim_users_v1(self) -> DataFrame:
        return gold.dim_users_v1(self.orders)

    @cached_property
    def dim_order_category(self) -> DataFrame:
        return gold.dim_order_category(self.spark)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return gold.fact_orders(self.orders)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return gold.fact_order_items(self.lines, self.orders)

    @cached_property
    def fact_order_items_v1(self) -> DataFrame:
        return gold.fact_order_items_v1(self.lines, self.orders)

    @cached_property
    def items_with_order_number(self) -> DataFrame:
        """Line fact with each line's order_number (key-checked headers)."""
        heads = self.orders.select("order_id", "user_id", "order_number")
        heads = fail_on_key_violation(heads, ["order_id"], "order_headers")
        return self.lines.join(heads, "order_id").select(
            "order_id", "user_id", "order_number", "product_id", "add_to_cart_order", "reordered"
        )

    def gold_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_products": self.dim_products,
            "dim_time_slot": self.dim_time_slot,
            "dim_users": self.dim_users,
            "dim_order_category": self.dim_order_category,
            "fact_orders": self.fact_orders,
            "fact_order_items": self.fact_order_items,
        }

    def gold_tables_v1(self) -> dict[str, DataFrame]:
        return {
            "dim_products_v1": self.dim_products_v1,
            "dim_time_slot_v1": self.dim_time_slot_v1,
            "dim_users_v1": self.dim_users_v1,
            "fact_order_items_v1": self.fact_order_items_v1,
        }

    def silver_tables(self) -> dict[str, DataFrame]:
        return {
            "aisles": self.aisles,
            "departments": self.departments,
            "products": self.products,
            "orders": self.orders,
            "order_products": self.order_products,
        }


def lines_with_source(wh: Warehouse) -> DataFrame:
    """Both raw line tables with a ``source`` label ('prior' or 'train')."""
    return wh.raw.lines(with_source=True)


def anchor_id_by_name(products: DataFrame, name: str):
    """The id of the product whose silver name equals ``name`` ignoring case and trailing spaces.

    Returns None when no product matches; raises when several do. At most
    two ids are collected.
    """
    key = F.lower(F.rtrim(F.col("product_name")))
    found = products.where(key == name.rstrip(" ").lower()).select("product_id").limit(2).collect()
    if len(found) > 1:
        raise ValueError(f"product name {name!r} is ambiguous: several products carry it")
    return found[0]["product_id"] if found else None
