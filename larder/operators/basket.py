"""Market-basket analysis over order lines.

A basket is the set of distinct non-NULL products of one non-NULL order id.
Pair counting follows one plan throughout:

1. drop lines with a NULL order or product;
2. reduce each order to a sorted set of products (one shuffle by order), so
   a plain count of pairs equals the distinct-order count;
3. make only pairs A < B, a bounded number at a time, and sum equal ones before
   they are shuffled (``pair_counting``), so a hot product such as a staple in
   a third of all baskets sends few partial counts;
4. apply the threshold, then mirror the survivors.

Measures that need per-product basket counts or the number of baskets reuse
the same basket shuffle; Spark's exchange reuse runs it once per query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import ratio
from larder.functions.joins import hot_key_side, top_k_per_group
from larder.operators.pair_counting import count_pairs
from larder.session import checkpoint_dir

# Pairs must be bought together in more than this many orders to be kept.
PAIR_MIN_ORDERS = 10

# Baskets larger than this many products have their pair generation split
# over several tasks.
PAIR_CHUNK = 1024

# So many of the products found in the most baskets are common. With b products
# in a basket on average, any other is in at most b / COMMON_PRODUCTS of them.
COMMON_PRODUCTS = 100


def basket_lines(lines: DataFrame) -> DataFrame:
    """(order_id, product_id) of lines with both keys present, repeats kept."""
    return lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id"
    )


def baskets(lines: DataFrame) -> DataFrame:
    """One row per basket: order_id and its sorted, distinct product ids."""
    # Lists are gathered faster than sets, and few orders repeat a product.
    return basket_lines(lines).groupBy("order_id").agg(F.sort_array(F.array_distinct(F.collect_list("product_id"))).alias("items"))


def product_baskets(basket_df: DataFrame) -> DataFrame:
    """n(A): the number of baskets containing each product."""
    return (
        basket_df.select(F.explode("items").alias("product_id"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )


def basket_count(basket_df: DataFrame):
    """N, the number of baskets, as a scalar-subquery column (no collect, no cross join)."""
    return basket_df.select(F.count(F.lit(1))).scalar()


def _pairs_from(positions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pairs whose first product sits in positions [_lo, _lo + _len) of each sorted basket."""
    first = positions.select(
        "order_id",
        *keep,
        "items",
        "_lo",
        F.posexplode(F.slice("items", F.col("_lo") + 1, F.col("_len"))).alias("pos", "product_id_A"),
    )
    return first.select(
        "order_id",
        *keep,
        "product_id_A",
        F.explode(F.slice("items", F.col("_lo") + F.col("pos") + 2, F.size("items"))).alias("product_id_B"),
    )


def _positions(basket_df: DataFrame, chunk: int, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Small and large baskets with a range of first positions, [_lo, _lo + _len), to take pairs from.

    Baskets of at most ``chunk`` products emit their pairs where they were
    built. A larger basket is cut into chunks of ``chunk`` first positions,
    which are spread over tasks by (order, chunk), so no task emits more than
    ``chunk`` times the basket's size, however large one basket is.
    """
    size = F.size("items")
    small = basket_df.where(size <= chunk).select(
        "order_id", *keep, "items", F.lit(0).alias("_lo"), size.alias("_len")
    )
    big = (
        basket_df.where(size > chunk)
        .select(
            "order_id",
            *keep,
            "items",
            F.explode(F.sequence(F.lit(0), F.floor((size - 1) / chunk).cast("int"))).alias("_chunk"),
        )
        .select("order_id", *keep, "items", (F.col("_chunk") * chunk).alias("_lo"), F.lit(chunk).alias("_len"))
        .repartition("order_id", "_lo")
    )
    return small, big


def unordered_pairs(basket_df: DataFrame, chunk: int = PAIR_CHUNK, keep: tuple[str, ...] = ()) -> DataFrame:
    """(order_id, [keep...], product_id_A, product_id_B) for every A < B within a basket.

    Large baskets are spread over tasks. Columns named in ``keep`` ride along with every pair.
    """
    small, big = _positions(basket_df, chunk, keep)
    return _pairs_from(small, keep).unionByName(_pairs_from(big, keep))


def companion_lists(basket_df: DataFrame, chunk: int = PAIR_CHUNK) -> DataFrame:
    """(first, others) for each product of a basket and those after it, dealt out by ``first``.

    Two products always come in the same order, so each pair is in the lists of one of
    them only. Common products come last, the most common at the end: a staple of nearly
    every basket is first in hardly any list, and no task gets too many.
    """
    common = product_baskets(basket_df).orderBy(F.desc("baskets"), "product_id").limit(COMMON_PRODUCTS)
    by_count = F.array_sort(F.collect_list(F.struct("baskets", "product_id")))["product_id"]
    common = common.agg(by_count.alias("common")).scalar()
    ordered = F.concat(F.array_except("items", common), F.array_intersect(common, "items"))

    def lists_from(positions: DataFrame) -> DataFrame:
        # The outer form adds no filter on the items, which would work out their order twice.
        heads = F.posexplode_outer(F.slice("items", F.col("_lo") + 1, F.col("_len"))).alias("pos", "first")
        at = F.col("_lo") + F.col("pos")
        firsts = positions.select(ordered.alias("items"), "_lo", "_len").select("items", "_lo", heads)
        return firsts.where(at + 1 < F.size("items")).select("first", F.slice("items", at + 2, F.size("items")).alias("others"))

    small, big = _positions(basket_df, chunk)
    return lists_from(small).unionByName(lists_from(big)).repartition("first")


def pair_counts(basket_df: DataFrame, more_than: int | None = PAIR_MIN_ORDERS) -> DataFrame:
    """Unordered pairs (A < B) with their basket counts, kept when above ``more_than``."""
    return count_pairs(basket_df.select("items", F.size("items").alias("leading")), more_than)


def mirror(pairs: DataFrame, a: str = "product_id_A", b: str = "product_id_B") -> DataFrame:
    """Both directions of each unordered pair, other columns copied."""
    rest = [c for c in pairs.columns if c not in (a, b)]
    both = F.explode(
        F.array(
            F.struct(F.col(a).alias("x"), F.col(b).alias("y")),
            F.struct(F.col(b).alias("x"), F.col(a).alias("y")),
        )
    )
    return pairs.select(both.alias("_p"), *rest).select(
        F.col("_p.x").alias(a), F.col("_p.y").alias(b), *rest
    )


def product_pairs(lines: DataFrame, more_than: int = PAIR_MIN_ORDERS) -> DataFrame:
    """For each ordered pair of different products, the distinct orders holding both.

    Symmetric; keeps counts strictly above ``more_than``. Lines are taken as
    delivered (orphans count); repeated lines change nothing.
    """
    return mirror(pair_counts(baskets(lines), more_than)).select(
        "product_id_A", "product_id_B", "items_bought_together"
    )


def companions_of(lines: DataFrame, anchor_id, more_than: int | None = PAIR_MIN_ORDERS) -> DataFrame:
    """Pair counts (anchor, B) for one anchor, from the anchor's baskets only.

    Equal to the anchor's rows of ``product_pairs`` without generating any
    other pair: baskets holding the anchor are exploded once and their
    products counted (one shuffle by order, one by product with partial
    aggregation).
    """
    held = baskets(lines).where(F.array_contains("items", F.lit(anchor_id).cast("bigint")))
    together = (
        held.select(F.explode("items").alias("product_id"))
        .where(F.col("product_id") != anchor_id)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("items_bought_together"))
    )
    if more_than is not None:
        together = together.where(F.col("items_bought_together") > more_than)
    return together.select(
        F.lit(anchor_id).cast("bigint").alias("product_id_A"),
        F.col("product_id").alias("product_id_B"),
        "items_bought_together",
    )


def top_companions(pairs: DataFrame, products: DataFrame, anchor_id, k: int = 10) -> DataFrame:
    """The anchor's k most frequent companions that are in the catalogue.

    ``products`` is the product dimension (product_id, product_name).
    Companions missing from it drop out before the limit; ties go to the
    lower companion id.
    """
    names = products.select(F.col("product_id").alias("product_id_B"), F.col("product_name").alias("companion_product"))
    joined = pairs.where(F.col("product_id_A") == anchor_id).join(names, "product_id_B", "inner")
    return (
        joined.orderBy(F.desc("items_bought_together"), F.asc("product_id_B"))
        .limit(k)
        .select("companion_product", F.col("items_bought_together").alias("times_bought_together"))
    )


def association_rules(lines: DataFrame, more_than: int = PAIR_MIN_ORDERS) -> DataFrame:
    """Support, confidence and lift of every ordered pair above the threshold."""
    b = baskets(lines)
    n = basket_count(b)
    counts = product_baskets(b)
    n_a = counts.select(F.col("product_id").alias("product_id_A"), F.col("baskets").alias("n_a"))
    n_b = counts.select(F.col("product_id").alias("product_id_B"), F.col("baskets").alias("n_b"))
    pairs = mirror(pair_counts(b, more_than)).join(n_a, "product_id_A").join(n_b, "product_id_B")
    together = F.col("items_bought_together")
    return pairs.select(
        "product_id_A",
        "product_id_B",
        "items_bought_together",
        (together / n).alias("support"),
        ratio(together, "n_a").alias("confidence"),
        (together.cast("double") * n / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def ranked_companions(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Each product's k most frequent companions: product_id, rank, companion_id, count."""
    ranked = top_k_per_group(
        pairs,
        ["product_id_A"],
        [F.desc("items_bought_together"), F.asc("product_id_B")],
        k,
    )
    return ranked.select(
        F.col("product_id_A").alias("product_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("product_id_B").alias("companion_id"),
        F.col("items_bought_together").alias("times_bought_together"),
    )


def hot_product_cross_sell(lines: DataFrame) -> DataFrame:
    """Companions of the product found in the most baskets (ties: lowest id).

    No threshold. The anchor, its basket count and the number of baskets
    are scalar subqueries over the same basket sets, so the whole query is
    one lazy plan; only the anchor's baskets are exploded.
    """
    b = baskets(lines)
    n = basket_count(b)
    counts = product_baskets(b)
    top = counts.orderBy(F.desc("baskets"), F.asc("product_id")).limit(1)
    anchor_id = top.select("product_id").scalar()
    n_anchor = top.select("baskets").scalar()
    together = (
        b.where(F.array_contains("items", anchor_id))
        .select(F.explode("items").alias("product_id"))
        .where(F.col("product_id") != anchor_id)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("together"))
    )
    n_b = counts.select("product_id", F.col("baskets").alias("n_b"))
    return together.join(n_b, "product_id").select(
        anchor_id.alias("anchor_id"),
        F.col("product_id").alias("companion_id"),
        "together",
        ratio("together", n_anchor).alias("share_of_anchor"),
        (F.col("together").cast("double") * n / (n_anchor.cast("double") * F.col("n_b"))).alias("lift"),
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Orders and line rows per basket size (distinct products per order)."""
    per_order = basket_lines(lines).groupBy("order_id").agg(
        F.countDistinct("product_id").alias("basket_size"), F.count(F.lit(1)).alias("line_rows")
    )
    return per_order.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("line_rows").alias("line_rows")
    ).select(F.col("basket_size").cast("bigint"), "orders", F.col("line_rows").cast("bigint"))


def category_pair_affinity(lines: DataFrame, products: DataFrame, level: str = "aisle") -> DataFrame:
    """Orders holding products of two different categories, per ordered pair.

    ``products`` is the product dimension; lines whose product is not in it
    are ignored. Baskets are reduced to their set of category names, so the
    pair step works on a few dozen names per order at most.
    """
    labelled = basket_lines(lines).join(products.select("product_id", level), "product_id", "inner")
    cats = labelled.groupBy("order_id").agg(F.array_sort(F.collect_set(level)).alias("items"))
    pairs = (
        unordered_pairs(cats)
        .groupBy(F.col("product_id_A").alias(f"{level}_a"), F.col("product_id_B").alias(f"{level}_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return mirror(pairs, f"{level}_a", f"{level}_b")


def department_basket_mix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Share of baskets holding each department and how many departments they span."""
    labelled = basket_lines(lines).join(products.select("product_id", "department"), "product_id", "inner")
    per_order = labelled.groupBy("order_id").agg(F.collect_set("department").alias("deps"))
    n = per_order.select(F.count(F.lit(1))).scalar()
    exploded = per_order.select(F.explode("deps").alias("department"), F.size("deps").alias("k"))
    return exploded.groupBy("department").agg(
        F.count(F.lit(1)).alias("baskets"), F.avg("k").alias("avg_departments")
    ).select("department", "baskets", (F.col("baskets") / n).alias("basket_share"), "avg_departments")


def product_triples(lines: DataFrame, more_than: int = PAIR_MIN_ORDERS) -> DataFrame:
    """Sets of three products (ascending ids) bought together in more than ``more_than`` orders.

    A triple can only pass if each of its pairs passes. Its first product's
    lists hold all its occurrences: they are cut down to the products that the
    first one is frequent with, and what is left is counted where it is. Only
    the lists are shuffled, never pairs or triples.
    """
    lists = companion_lists(baskets(lines))
    frequent = (
        lists.select("first", F.explode_outer("others").alias("other"))  # no list is empty
        .groupBy("first", "other")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") > more_than)
    )
    partners = frequent.groupBy("first").agg(F.collect_list("other").alias("partners"))
    # The order of the partners also fixes in which order the other two products of a triple come.
    kept = lists.join(partners.hint("shuffle_hash"), "first").select(
        "first", F.array_intersect("partners", "others").alias("others")
    )
    second = kept.select("first", "others", F.posexplode_outer("others").alias("pos", "second"))
    third = F.explode(F.slice("others", F.col("pos") + 2, F.size("others"))).alias("third")
    ids = F.array_sort(F.array("first", "second", "third"))
    return (
        second.where(F.col("pos") + 1 < F.size("others"))
        .select("first", "second", third)
        .groupBy("first", "second", "third")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") > more_than)
        .select(*(ids[i].alias(f"product_id_{i + 1}") for i in range(3)), "orders")
    )


def frequent_itemsets(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every product set in at least ``min_support`` of all baskets, grown one product at a time.

    A set can only pass if the set without its last product passes. Baskets are
    cut down to the products that pass alone, equal ones become one row with
    their number, and each further step looks only at what follows a set that
    passed. Counts are combined before their shuffle, so what is shuffled
    depends on the sets and not on how many baskets hold them.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    # Each basket also counts once under NULL, which no product has: their number.
    held = baskets(lines).select(F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "items")).alias("product_id"))
    counts = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets")).checkpoint()
    n = counts.where("product_id is null").agg(F.coalesce(F.sum("baskets"), F.lit(0))).first()[0]
    passed = F.col("baskets") >= min_support * n
    single = counts.where(F.col("product_id").isNotNull() & passed).select("product_id")
    left = baskets(lines.join(hot_key_side(single), "product_id", "left_semi")).groupBy(F.col("items").alias("rest")).agg(F.count(F.lit(1)).alias("baskets"))
    left = left.select(F.array().cast("array<bigint>").alias("items"), "rest", "baskets").checkpoint()
    found = []
    while not left.isEmpty():
        grown = left.select("items", "rest", "baskets", F.posexplode("rest").alias("pos", "next")).select(
            F.array_append("items", F.col("next")).alias("items"), F.slice("rest", F.col("pos") + 2, F.size("rest")).alias("rest"), "baskets"
        )
        sets = grown.groupBy("items").agg(F.sum("baskets").alias("baskets")).where(passed).checkpoint()
        found.append(sets)
        onward = grown.where(F.size("rest") > 0).join(hot_key_side(sets.select("items")), "items", "left_semi")
        left = onward.groupBy("items", "rest").agg(F.sum("baskets").alias("baskets")).checkpoint()
    if not found:
        return spark.createDataFrame([], "items array<bigint>, size int, baskets bigint, support double")
    return reduce(DataFrame.unionByName, found).select("items", F.size("items").alias("size"), "baskets", (F.col("baskets") / n).alias("support"))


def pair_lift_by_group(lines: DataFrame, order_groups: DataFrame, more_than: int = PAIR_MIN_ORDERS) -> DataFrame:
    """Pair counts and lift within each group of orders (for example a customer segment).

    ``order_groups`` maps order_id to ``group``. Baskets carry their group,
    pairs are counted per (group, A, B) with partial aggregation, and lift
    uses the group's own basket counts: n_g(A,B) * N_g / (n_g(A) * n_g(B)).
    Both directions are returned for pairs above ``more_than`` in a group.
    """
    b = baskets(lines).join(order_groups.select("order_id", "group"), "order_id")
    n_group = b.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    n_item = b.select("group", F.explode("items").alias("product_id")).groupBy("group", "product_id").agg(
        F.count(F.lit(1)).alias("n_item")
    )
    pairs = (
        unordered_pairs(b, keep=("group",))
        .groupBy("group", "product_id_A", "product_id_B")
        .agg(F.count(F.lit(1)).alias("items_bought_together"))
        .where(F.col("items_bought_together") > more_than)
    )
    both = mirror(pairs)
    n_a = n_item.select("group", F.col("product_id").alias("product_id_A"), F.col("n_item").alias("n_a"))
    n_b = n_item.select("group", F.col("product_id").alias("product_id_B"), F.col("n_item").alias("n_b"))
    joined = both.join(n_group, "group").join(n_a, ["group", "product_id_A"]).join(n_b, ["group", "product_id_B"])
    together = F.col("items_bought_together")
    return joined.select(
        "group",
        "product_id_A",
        "product_id_B",
        "items_bought_together",
        (together / F.col("n")).alias("support"),
        ratio(together, "n_a").alias("confidence"),
        (together.cast("double") * F.col("n") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )
