"""Warehouse refresh jobs: bronze to silver to gold and the pair table.

Each refresh writes new versions of its tables into a ``TableStore``,
checks them and publishes them together; a failure raises and leaves the
previously published versions current. The daily refresh loads new deliveries
and rebuilds only the tables that read something new, directly or through
another table, and publishes them all at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import basket, gold, quality, sales, silver
from larder.plans.analysis import DEFAULT_ANCHOR
from larder.plans.model import Warehouse, anchor_id_by_name
from larder.session import work_dir
from larder.sources import csv_ingest
from larder.sources.store import Layout, TableStore
from larder.sources.tables import SCHEMAS, load, with_archive_name

SILVER_TABLES = ("aisles", "departments", "products", "orders", "order_products")
BRONZE_TABLES = (
    "aisles",
    "departments",
    "products",
    "order_headers",
    "order_products__prior",
    "order_products__train",
)

# Keys that must be non-NULL and unique before a gold table is published.
GOLD_KEYS = {
    "dim_products": ["product_id"],
    "dim_time_slot": ["time_slot_id"],
    "dim_users": ["user_id"],
    "dim_order_category": ["order_category_id"],
    "fact_orders": ["order_id"],
}
GOLD_KEYS_V1 = {
    "dim_products_v1": ["product_id"],
    "dim_time_slot_v1": ["time_slot_id"],
    "dim_users_v1": ["user_id"],
}

# Orders and their lines meet by order in the line fact and the baskets: in
# buckets of order ids they do so without a shuffle.
SILVER_LAYOUTS = {"orders": Layout(bucket_by=("order_id",)), "order_products": Layout(bucket_by=("order_id",))}
GOLD_LAYOUTS = {"fact_orders": Layout(cluster_by=("order_id",))}
PAIR_LAYOUT = Layout(cluster_by=("product_id_A", "product_id_B"))


def _key_checks(keys: Mapping[str, list[str]]):
    return {name: (lambda df, k=k, n=name: quality.assert_keys(df, k, n)) for name, k in keys.items()}


def silver_from_bronze(bronze: Mapping[str, DataFrame], load_time: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The five silver tables from the six bronze (or Parquet-delivered) tables."""
    return {
        "aisles": silver.clean_aisles(bronze["aisles"], load_time),
        "departments": silver.clean_departments(bronze["departments"], load_time),
        "products": silver.clean_products(bronze["products"], load_time),
        "orders": silver.clean_orders(bronze["order_headers"], load_time),
        "order_products": silver.clean_order_products(
            bronze["order_products__prior"], bronze["order_products__train"], load_time
        ),
    }


def refresh_silver(store: TableStore, bronze: Mapping[str, DataFrame], load_time: dt.datetime | None = None) -> DataFrame:
    """Rebuild all silver tables; orders and their lines are written in buckets of order ids."""
    return store.refresh(silver_from_bronze(bronze, load_time), SILVER_LAYOUTS)


def gold_from_silver(spark: SparkSession, s: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "dim_products": gold.dim_products(s["products"], s["departments"], s["aisles"], check_key=False),
        "dim_time_slot": gold.dim_time_slot(s["orders"]),
        "dim_users": gold.dim_users(s["orders"]),
        "dim_order_category": gold.dim_order_category(spark),
        "fact_orders": gold.fact_orders(s["orders"], check_key=False),
        "fact_order_items": gold.fact_order_items(s["order_products"], s["orders"]),
    }


def gold_v1_from_silver(s: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "dim_products_v1": gold.dim_products_v1(s["products"], s["departments"], s["aisles"]),
        "dim_time_slot_v1": gold.dim_time_slot_v1(s["orders"]),
        "dim_users_v1": gold.dim_users_v1(s["orders"]),
        "fact_order_items_v1": gold.fact_order_items_v1(s["order_products"], s["orders"]),
    }


def refresh_gold(store: TableStore, silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rebuild the current star schema; keys are checked on the written versions."""
    return store.refresh(gold_from_silver(store.spark, silver_tables), GOLD_LAYOUTS, _key_checks(GOLD_KEYS))


def refresh_gold_v1(store: TableStore, silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    return store.refresh(gold_v1_from_silver(silver_tables), {}, _key_checks(GOLD_KEYS_V1))


def refresh_pairs(store: TableStore, order_products: DataFrame, more_than: int = basket.PAIR_MIN_ORDERS) -> DataFrame:
    """Rebuild the pair table, clustered by (product_id_A, product_id_B)."""
    pairs = basket.product_pairs(order_products, more_than)
    return store.refresh({"fact_market_basket": pairs}, {"fact_market_basket": PAIR_LAYOUT})


# What each warehouse table reads. Tables are named <layer>/<table>.
READS = {
    "silver/aisles": ("bronze/aisles",),
    "silver/departments": ("bronze/departments",),
    "silver/products": ("bronze/products",),
    "silver/orders": ("bronze/order_headers",),
    "silver/order_products": ("bronze/order_products__prior", "bronze/order_products__train"),
    "gold/dim_products": ("silver/products", "silver/departments", "silver/aisles"),
    "gold/dim_time_slot": ("silver/orders",),
    "gold/dim_users": ("silver/orders",),
    "gold/dim_order_category": (),
    "gold/fact_orders": ("silver/orders",),
    "gold/fact_order_items": ("silver/order_products", "silver/orders"),
    "gold/fact_market_basket": ("silver/order_products",),
}


def _in_layer(layer: str, named: Mapping) -> dict:
    return {f"{layer}/{name}": value for name, value in named.items()}


def _bronze_tables(spark: SparkSession, warehouse: str, loaded: Mapping[str, str]) -> dict[str, DataFrame]:
    """The bronze tables; one without rows so far is empty."""
    audit = "_source_file_name string, _etl_load_datetime timestamp_ntz"

    def empty(table: str) -> DataFrame:
        names = [column.split()[0] for column in SCHEMAS[table].split(", ")]
        return spark.createDataFrame([], ", ".join([*(f"{n} string" for n in names if n != "delivered_at"), audit]))

    return {t: csv_ingest.read_bronze(spark, warehouse, t) if t in loaded else empty(t) for t in BRONZE_TABLES}


def refresh_changed(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rebuild every warehouse table that reads something new and publish them together.

    Each version records the versions of the tables it was built from; a table is
    rebuilt if these are no longer the current ones. Returns (layer, table_name, rows) of the
    rebuilt tables. A failure is raised and leaves all tables as they were.
    """
    store = TableStore(spark, warehouse)
    current, built = store.current(), {}
    # A bronze table's version is the number and last load time of its deliveries.
    loaded = csv_ingest.loaded_versions(spark, warehouse)
    versions = {f"bronze/{name}": loaded.get(name, "") for name in BRONZE_TABLES}
    layouts = _in_layer("silver", SILVER_LAYOUTS) | _in_layer("gold", GOLD_LAYOUTS | {"fact_market_basket": PAIR_LAYOUT})
    checks = _in_layer("gold", _key_checks(GOLD_KEYS))

    def rebuild(layer: str, frames: Mapping[str, DataFrame]) -> None:
        inputs = {name: {source: versions[source] for source in reads} for name, reads in READS.items() if name.startswith(layer)}
        stale = {n: frames[n] for n, read in inputs.items() if n not in current or dict(current[n].inputs) != read}
        built.update(store.build(stale, layouts, checks, inputs) if stale else {})
        versions.update({name: (built.get(name) or current[name]).path for name in inputs})

    rebuild("silver", _in_layer("silver", silver_from_bronze(_bronze_tables(spark, warehouse, loaded))))
    silver_tables = {name: store.read_version(built.get(f"silver/{name}") or current[f"silver/{name}"]) for name in SILVER_TABLES}
    gold_tables = gold_from_silver(spark, silver_tables) | {"fact_market_basket": basket.product_pairs(silver_tables["order_products"])}
    rebuild("gold", _in_layer("gold", gold_tables))
    if built:
        store.publish(built)
    return spark.createDataFrame([(*name.split("/"), v.rows) for name, v in built.items()], "layer string, table_name string, rows bigint")


def daily_refresh(spark: SparkSession, inbound: str, warehouse: str, recursive: bool = True) -> DataFrame:
    """Load new deliveries into bronze, then bring silver, gold and the pair table up to date.

    Returns (layer, table_name, rows) for every table of the warehouse. The
    first failure is raised and all published tables keep their previous versions.
    """
    csv_ingest.ingest_new_files(spark, inbound, warehouse, recursive=recursive)
    refresh_changed(spark, warehouse)
    loaded = csv_ingest.read_log(spark, warehouse).where("status = 'loaded'").groupBy("target_table").agg(F.sum("rows_loaded").alias("rows"))
    bronze = loaded.where(F.col("target_table").isin(*BRONZE_TABLES)).select(F.lit("bronze").alias("layer"), F.col("target_table").alias("table_name"), "rows")
    tables = [(*name.split("/"), version.rows) for name, version in TableStore(spark, warehouse).current().items() if name in READS]
    return bronze.unionByName(spark.createDataFrame(tables, "layer string, table_name string, rows bigint"))


# Jobs over a folder of Parquet deliveries, publishing into the session's work area.
def parquet_bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Parquet deliveries as bronze inputs: line tables carry their archive names."""
    raw = load(spark, folder)
    return {
        "aisles": raw.aisles,
        "departments": raw.departments,
        "products": raw.products,
        "order_headers": raw.order_headers,
        "order_products__prior": with_archive_name(raw.prior, "order_products__prior"),
        "order_products__train": with_archive_name(raw.train, "order_products__train"),
    }


def _store(spark: SparkSession, layer: str) -> TableStore:
    return TableStore(spark, work_dir(spark, f"warehouse/{layer}"))


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the silver tables of a folder; returns rows per table."""
    return refresh_silver(_store(spark, "silver"), parquet_bronze(spark, folder))


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the current star schema of a folder; returns rows per table."""
    silver_tables = silver_from_bronze(parquet_bronze(spark, folder))
    return refresh_gold(_store(spark, "gold"), silver_tables)


def gold_refresh_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the earlier star schema of a folder; returns rows per table."""
    silver_tables = silver_from_bronze(parquet_bronze(spark, folder))
    return refresh_gold_v1(_store(spark, "gold_v1"), silver_tables)


def market_basket_refresh(spark: SparkSession, folder: str, more_than: int = basket.PAIR_MIN_ORDERS) -> DataFrame:
    """Rebuild and publish the pair table; returns the published table."""
    store = _store(spark, "gold")
    lines = load(spark, folder).lines().select("order_id", "product_id")
    refresh_pairs(store, lines, more_than)
    return store.read("fact_market_basket")


def revenue_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Price every order line and publish the revenue fact; returns the published table."""
    store, raw = _store(spark, "gold"), load(spark, folder)
    store.refresh({"fact_revenue": sales.priced_lines(raw.lines(), raw.checkouts, raw.product_prices)})
    return store.read("fact_revenue")


def customer_segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the history of each customer's frequency segment; returns the published table."""
    store = _store(spark, "gold")
    store.refresh({"customer_segment_history": sales.segment_history(load(spark, folder).checkouts)})
    return store.read("customer_segment_history")


def stored_companions(store: TableStore, products: DataFrame, name: str, k: int = 10) -> DataFrame:
    """The k most frequent companions of the product called ``name``, from the published pair table alone.

    Fails if no pair table has been published.
    """
    pairs = store.read("fact_market_basket")
    anchor = anchor_id_by_name(products, name)
    return basket.top_companions(pairs.where(F.lit(anchor is not None)), products, anchor or 0, k)


def stored_companion_lookup(spark: SparkSession, folder: str, name: str = DEFAULT_ANCHOR, k: int = 10) -> DataFrame:
    """Publish the pair table, then answer a companion lookup from it."""
    market_basket_refresh(spark, folder)
    return stored_companions(_store(spark, "gold"), Warehouse(spark, folder).dim_products, name, k)
