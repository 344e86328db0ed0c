"""Silver layer: typed copies of the delivered tables.

Every function keeps every input row: there is no filtering, trimming or
deduplication. Inputs may be all-text bronze tables or already-typed Parquet
deliveries; a cast to the type a column already has is removed by Catalyst.
Casts are strict (ANSI mode), so one bad value fails the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import clean_text, null_tokens, parse_gap


def load_time(at: dt.datetime | None = None) -> Column:
    """The load time stamped on silver rows: ``at``, or the query's clock."""
    if at is None:
        return F.localtimestamp()
    return F.lit(at).cast("timestamp_ntz")


def _typed(df: DataFrame, name: str, type_name: str) -> Column:
    """Strict cast of a column that may arrive as text or already typed.

    Text NULL tokens become NULL first, so they do not fail the cast.
    """
    if dict(df.dtypes)[name] == "string":
        return null_tokens(name).cast(type_name).alias(name)
    return F.col(name).cast(type_name).alias(name)


def clean_aisles(bronze: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return bronze.select(
        _typed(bronze, "aisle_id", "bigint"),
        clean_text("aisle", 255).alias("aisle"),
        load_time(at).alias("_etl_load_datetime"),
    )


def clean_departments(bronze: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return bronze.select(
        _typed(bronze, "department_id", "bigint"),
        clean_text("department", 255).alias("department"),
        load_time(at).alias("_etl_load_datetime"),
    )


def clean_products(bronze: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return bronze.select(
        _typed(bronze, "product_id", "bigint"),
        clean_text("product_name", 500).alias("product_name"),
        _typed(bronze, "aisle_id", "bigint"),
        _typed(bronze, "department_id", "bigint"),
        load_time(at).alias("_etl_load_datetime"),
    )


def _byte_range(c: Column, name: str) -> Column:
    """Weekday and hour are unsigned bytes upstream: outside 0..255 fails the job."""
    return F.when(
        c.isNotNull() & ~c.between(0, 255),
        F.raise_error(F.concat(F.lit(f"{name} outside 0..255: "), c.cast("string"))),
    ).otherwise(c).cast("smallint").alias(name)


def clean_orders(bronze: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    dow = _typed(bronze, "order_dow", "int")
    hour = _typed(bronze, "order_hour_of_day", "int")
    return bronze.select(
        _typed(bronze, "order_id", "bigint"),
        _typed(bronze, "user_id", "bigint"),
        clean_text("eval_set", 50).alias("eval_set"),
        _typed(bronze, "order_number", "int"),
        _byte_range(dow, "order_dow"),
        _byte_range(hour, "order_hour_of_day"),
        parse_gap("days_since_prior_order").alias("days_since_prior_order"),
        load_time(at).alias("_etl_load_datetime"),
    )


LINE_COLUMNS = ("order_id", "product_id", "add_to_cart_order", "reordered")


def _typed_lines(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        _typed(bronze, "order_id", "bigint"),
        _typed(bronze, "product_id", "bigint"),
        _typed(bronze, "add_to_cart_order", "int"),
        _typed(bronze, "reordered", "smallint"),
        clean_text("_source_file_name", 255).alias("_source_file_name"),
    )


def clean_order_products(prior: DataFrame, train: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Both line tables stacked with UNION ALL and typed; repeats and orphans kept.

    Both inputs must carry ``_source_file_name``, the archive name of the
    delivery each row came from.
    """
    lines = _typed_lines(prior).unionByName(_typed_lines(train))
    return lines.withColumn("_etl_load_datetime", load_time(at))
