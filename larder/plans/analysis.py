"""Jobs answering the basket, report and data-quality questions of a folder.

Each function takes a session and the folder holding the six delivered
tables, composes operators over the lazily built warehouse model and
returns one DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.joins import hot_key_side
from larder.operators import approx, basket, graph, ml, quality, reports, sales, stock
from larder.plans.model import Warehouse, anchor_id_by_name, lines_with_source
from larder.sources.tables import TABLES, load

# Product whose companions the lookup returns when no name is given.
DEFAULT_ANCHOR = "Sunnyvale Ripe Banana Bunch"


# basket analysis --------------------------------------------------------------
def market_basket_pairs(spark: SparkSession, folder: str, more_than: int = basket.PAIR_MIN_ORDERS) -> DataFrame:
    """Ordered product pairs bought together in more than ``more_than`` orders."""
    return basket.product_pairs(Warehouse(spark, folder).lines, more_than)


def companion_lookup(
    spark: SparkSession, folder: str, name: str = DEFAULT_ANCHOR, k: int = 10, more_than: int = basket.PAIR_MIN_ORDERS
) -> DataFrame:
    """The k products most often bought with the product called ``name``.

    Only baskets holding the anchor are counted, which gives the anchor's
    rows of the pair table without counting every pair.
    """
    wh = Warehouse(spark, folder)
    anchor = anchor_id_by_name(wh.products, name)
    if anchor is None:
        return spark.createDataFrame([], "companion_product string, times_bought_together bigint")
    pairs = basket.companions_of(wh.lines, anchor, more_than)
    return basket.top_companions(pairs, wh.dim_products, anchor, k)


def association_rules(spark: SparkSession, folder: str, more_than: int = basket.PAIR_MIN_ORDERS) -> DataFrame:
    return basket.association_rules(Warehouse(spark, folder).lines, more_than)


def all_product_companions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Every product's k most frequent companions, ranked (cross-sell table)."""
    return basket.ranked_companions(basket.product_pairs(Warehouse(spark, folder).lines), k)


def item_deep_dive(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per catalogue product: units, buyers, reorder rate, cart position, top companions."""
    wh = Warehouse(spark, folder)
    items = wh.fact_order_items.where(F.col("product_id").isNotNull())
    stats = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.countDistinct("user_id").alias("buyers"),
        F.coalesce(F.sum("reordered"), F.lit(0)).alias("reorders"),
        F.avg("add_to_cart_order").alias("avg_cart_position"),
    )
    top = basket.ranked_companions(basket.product_pairs(wh.lines), k)
    companions = top.groupBy("product_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "companion_id"))), lambda s: s["companion_id"]).alias(
            "top_companions"
        )
    )
    out = wh.dim_products.select("product_id", "product_name").join(stats, "product_id", "left").join(
        companions, "product_id", "left"
    )
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return out.select(
        "product_id",
        "product_name",
        units.alias("units"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint").alias("buyers"),
        F.when(units > 0, F.col("reorders").cast("double") / units).alias("reorder_rate"),
        "avg_cart_position",
        F.coalesce(F.col("top_companions"), F.array().cast("array<bigint>")).alias("top_companions"),
    )


def aisle_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return basket.category_pair_affinity(wh.lines, hot_key_side(wh.dim_products), "aisle")


def department_basket_mix(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return basket.department_basket_mix(wh.lines, hot_key_side(wh.dim_products))


def product_triples(spark: SparkSession, folder: str, more_than: int = basket.PAIR_MIN_ORDERS) -> DataFrame:
    return basket.product_triples(Warehouse(spark, folder).lines, more_than)


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    return basket.frequent_itemsets(Warehouse(spark, folder).lines, min_support)


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return basket.basket_size_distribution(Warehouse(spark, folder).lines)


def hot_product_cross_sell(spark: SparkSession, folder: str) -> DataFrame:
    return basket.hot_product_cross_sell(Warehouse(spark, folder).lines)


# reports ----------------------------------------------------------------------
def first_in_cart_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.first_in_cart(wh.fact_order_items, wh.dim_products, k)


def reorder_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reorder_rate(Warehouse(spark, folder).fact_order_items)


def reorder_rate_by_aisle(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.reorder_rate(wh.fact_order_items, wh.dim_products, "aisle")


def reorder_rate_by_department(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.reorder_rate(wh.fact_order_items, wh.dim_products, "department")


def temporal_demand(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.temporal_demand(wh.fact_orders, wh.dim_time_slot)


def department_by_daypart(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.units_by_category_and_time(wh.fact_order_items, wh.dim_products, wh.dim_time_slot)


def aisle_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.units_by_category_and_time(
        wh.fact_order_items,
        wh.dim_products,
        wh.dim_time_slot,
        level="aisle",
        by="order_hour_of_day",
        share_name="share_of_aisle",
        with_reorders=False,
    )


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.executive_kpis(wh.fact_orders, wh.fact_order_items)


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.customer_360(wh.dim_users, wh.fact_order_items)


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.segment_summary(wh.dim_users, wh.fact_order_items, wh.orders)


def lapsing_customers(spark: SparkSession, folder: str, factor: float = 2.0) -> DataFrame:
    return reports.lapsing_customers(Warehouse(spark, folder).orders, factor)


def best_sellers_by_department(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.best_sellers(wh.fact_order_items, wh.dim_products, "department", k)


def best_sellers_by_aisle(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.best_sellers(wh.fact_order_items, wh.dim_products, "aisle", k)


def orders_per_time_slot(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.orders_per_time_slot(wh.fact_orders, wh.dim_time_slot)


def reorder_rate_by_order_number(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reorder_rate_by_order_number(Warehouse(spark, folder).items_with_order_number)


def days_between_orders_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.days_between_orders_distribution(Warehouse(spark, folder).orders)


def user_product_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_product_history(Warehouse(spark, folder).items_with_order_number)


def department_share_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.department_share_by_segment(wh.fact_order_items, wh.dim_users, wh.dim_products)


# data quality -----------------------------------------------------------------
def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    raw = load(spark, folder)
    return quality.key_violations(raw.products, raw.order_headers)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, non-NULL count and row count of every column of the six tables."""
    raw = load(spark, folder)
    frames = {
        "aisles": raw.aisles,
        "departments": raw.departments,
        "products": raw.products,
        "order_headers": raw.order_headers,
        "order_products__prior": raw.prior,
        "order_products__train": raw.train,
    }
    return reduce(DataFrame.unionByName, [quality.profile_table(frames[name], name) for name in TABLES])


def orphan_line_report(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return quality.orphan_line_report(lines_with_source(wh), wh.raw.order_headers, wh.raw.products)


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_line_report(lines_with_source(Warehouse(spark, folder)))


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return quality.late_line_report(wh.raw.lines(), wh.raw.order_headers)


def eval_set_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.eval_set_audit(load(spark, folder).order_headers)


def catalogue_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = load(spark, folder)
    return quality.catalogue_gap_report(raw.products, raw.aisles, raw.departments)


def gap_token_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.gap_token_audit(load(spark, folder).order_headers)


# approximate answers ----------------------------------------------------------
def approx_distinct_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return approx.distinct_buyers(Warehouse(spark, folder).fact_order_items)


def approx_cart_position_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return approx.cart_position_quantiles(wh.fact_order_items, hot_key_side(wh.dim_products))


def approx_top_pairs(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return approx.top_pairs(Warehouse(spark, folder).lines, k)


# co-purchase graph ---------------------------------------------------------------
# Lift above which a pair is a strong link between two products.
STRONG_LIFT = 1.5


def product_affinity_communities(spark: SparkSession, folder: str, min_lift: float = STRONG_LIFT) -> DataFrame:
    """Connected components of the graph of strong co-purchase links (lift above ``min_lift``)."""
    rules = basket.association_rules(Warehouse(spark, folder).lines)
    strong = rules.where(F.col("lift") > min_lift).select(
        F.col("product_id_A").alias("src"), F.col("product_id_B").alias("dst")
    )
    comps = graph.connected_components(strong)
    sizes = comps.groupBy("component").agg(F.count("*").alias("community_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("community_id"), "community_size"
    )


def product_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of products in the co-purchase graph weighted by pair counts."""
    pairs = basket.product_pairs(Warehouse(spark, folder).lines)
    edges = pairs.select(
        F.col("product_id_A").alias("src"), F.col("product_id_B").alias("dst"), F.col("items_bought_together").alias("weight")
    )
    return graph.pagerank(edges).select(F.col("node").alias("product_id"), "score")


# models ------------------------------------------------------------------------------
def customer_behaviour_clusters(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    wh = Warehouse(spark, folder)
    return ml.behaviour_clusters(reports.customer_360(wh.dim_users, wh.fact_order_items), k)


def reorder_prediction(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return ml.reorder_predictions(wh.fact_orders, wh.lines)


def reorder_prediction_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out precision, recall and F1 of the reorder model at several cut-offs."""
    return ml.reorder_metrics(reorder_prediction(spark, folder))


def product_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    wh = Warehouse(spark, folder)
    return ml.recommendations(wh.fact_orders, wh.lines, k)


def product_recommendation_hit_rate(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Share of customers whose latest order holds one of k products recommended from their history."""
    wh = Warehouse(spark, folder)
    return ml.recommendation_hit_rate(wh.fact_orders, wh.lines, k)


def basket_pair_lift_by_segment(spark: SparkSession, folder: str, more_than: int = basket.PAIR_MIN_ORDERS) -> DataFrame:
    """Support, confidence and lift of product pairs within each customer frequency segment."""
    wh = Warehouse(spark, folder)
    groups = wh.fact_orders.select("order_id", "user_id").join(wh.dim_users.select("user_id", "user_segment"), "user_id")
    out = basket.pair_lift_by_group(wh.lines, groups.select("order_id", F.col("user_segment").alias("group")), more_than)
    return out.withColumnRenamed("group", "user_segment")


# money and time -------------------------------------------------------------------------
def _priced(wh: Warehouse) -> DataFrame:
    return sales.priced_lines(wh.lines, wh.raw.checkouts, wh.raw.product_prices)


def revenue_by_category_and_hour(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return sales.revenue_by_category_and_hour(_priced(wh), wh.dim_products)


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return sales.customer_value_scores(_priced(wh), wh.raw.checkouts)


def purchasing_trend(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return sales.purchasing_trend(_priced(wh), wh.raw.checkouts)


def weekly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return sales.weekly_cohort_retention(load(spark, folder).checkouts)


def replenishment_due(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return sales.replenishment_due(wh.lines, wh.raw.checkouts)


def next_order_products(spark: SparkSession, folder: str, more_than: int = basket.PAIR_MIN_ORDERS) -> DataFrame:
    wh = Warehouse(spark, folder)
    return sales.next_order_products(wh.lines, wh.raw.order_headers, more_than)


def reorder_flag_check(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return sales.reorder_flag_check(wh.lines, wh.raw.order_headers)


def promotion_bundles(spark: SparkSession, folder: str, more_than: int = basket.PAIR_MIN_ORDERS) -> DataFrame:
    """Disjoint two-product bundles, chosen from the most frequent pairs down."""
    return sales.promotion_bundles(basket.pair_counts(basket.baskets(Warehouse(spark, folder).lines), more_than))


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders on which headers, checkouts and order lines disagree."""
    raw = load(spark, folder)
    return quality.order_reconciliation(raw.order_headers, raw.checkouts, raw.lines())


# stock and shelves ------------------------------------------------------------
def price_change_effect(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return stock.price_change_effect(wh.lines, wh.raw.checkouts, wh.raw.product_prices)


def product_substitutes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    wh = Warehouse(spark, folder)
    return stock.product_substitutes(wh.lines, wh.raw.order_headers, wh.products, k)


def shelf_layout(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return stock.shelf_layout(wh.lines, hot_key_side(wh.dim_products))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return stock.demand_forecast(wh.lines, wh.raw.checkouts)
