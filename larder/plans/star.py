"""Jobs returning the silver and gold tables of a folder of delivered tables.

Each function takes a session and the folder holding the six delivered
tables and returns one lazily planned DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans.model import Warehouse


def silver_aisles(spark: SparkSession, folder: str) -> DataFrame:
    """Typed aisle lookup, every row kept, names cut to 255 characters."""
    return Warehouse(spark, folder).aisles


def silver_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Typed department lookup, every row kept, names cut to 255 characters."""
    return Warehouse(spark, folder).departments


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalogue, every row kept, names cut to 500 characters."""
    return Warehouse(spark, folder).products


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order headers; unparsable day gaps become NULL."""
    return Warehouse(spark, folder).orders


def silver_order_products(spark: SparkSession, folder: str) -> DataFrame:
    """Both line tables stacked and typed, with the archive name of each delivery."""
    return Warehouse(spark, folder).order_products


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_products


def dim_products_v1(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_products_v1


def dim_time_slot(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_time_slot


def dim_time_slot_v1(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_time_slot_v1


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_users


def dim_users_v1(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_users_v1


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).fact_orders


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).fact_order_items


def fact_order_items_v1(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).fact_order_items_v1
