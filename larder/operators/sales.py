"""Money and time: priced order lines, customer value, retention, replenishment and offers.

``checkouts`` gives each order the date and hour at which it was placed,
``prices`` the price history of each product. Days are calendar dates of
``placed_at``; "today" is the latest of them, so results do not depend on
when a job runs.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import ratio
from larder.functions.joins import hot_key_side, top_k_per_group
from larder.operators.gold import HIGH_FREQUENCY_ORDERS, MEDIUM_FREQUENCY_ORDERS, segment
from larder.operators.pair_counting import count_pairs
from larder.session import checkpoint_dir

ACTIVE_DAYS = 28
# Groups into which the values of a column are cut to rank them in parallel.
RANK_PARTS = 100


def placed_lines(lines: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Each distinct order line with its customer and the time at which its order was placed, NULL without a checkout."""
    sold = lines.select("order_id", "product_id", "add_to_cart_order", "reordered").where("order_id is not null").distinct()
    return sold.join(checkouts.select("order_id", "user_id", "placed_at"), "order_id", "left")


def priced_lines(lines: DataFrame, checkouts: DataFrame, prices: DataFrame) -> DataFrame:
    """Each distinct order line with the price in force when its order was placed.

    Lines without a checkout or a price keep NULLs there; lines without an
    order id drop out. Among entries that start at the same time the one with
    the highest price_id holds. A product's few price entries travel as one
    array, so a line meets one row and no range join is needed.
    """
    history = prices.groupBy("product_id").agg(F.collect_list(F.struct("valid_from", "price_id", "price_cents")).alias("_prices"))
    in_force = F.array_max(F.filter("_prices", lambda p: p["valid_from"] <= F.col("placed_at")))
    return placed_lines(lines, checkouts).join(hot_key_side(history, made_of=prices), "product_id", "left").select(
        "order_id", "product_id", "add_to_cart_order", "reordered", "user_id", "placed_at", in_force["price_cents"].alias("price_cents")
    )


def revenue_by_category_and_hour(priced: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and reorder rate by department, aisle and hour, with subtotals (NULL stands for all).

    Lines are summed by product and hour before they meet the catalogue.
    """
    by_product = priced.where("price_cents is not null").groupBy("product_id", F.hour("placed_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("units"), F.sum("price_cents").alias("cents"), F.sum("reordered").alias("reorders")
    )
    named = by_product.join(products.select("product_id", "department", "aisle"), "product_id")
    return named.rollup("department", "aisle", "hour").agg(
        F.sum("units").alias("units"),
        F.sum("cents").alias("revenue_cents"),
        (F.coalesce(F.sum("reorders"), F.lit(0)).cast("double") / F.sum("units")).alias("reorder_rate"),
    )


def smallest_at(df: DataFrame, column: str, places: list[int]) -> list:
    """The values of ``column`` at ``places`` (from 1) of its ascending order, exact.

    Distinct values are cut into ranges by approximate quantiles and ranked
    inside each, so no task sorts them all. The driver sees one count for each
    range and one row for each place.
    """
    counts = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    edges = counts.agg(F.percentile_approx("v", [i / RANK_PARTS for i in range(1, RANK_PARTS)])).first()[0]
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(edges)))), lambda e: e < F.col("v")))
    ranged = counts.withColumn("part", part)
    held = {r["part"]: r["n"] for r in ranged.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    before = F.array(*[F.lit(sum(n for q, n in held.items() if q < p)) for p in range(max(held) + 1)])
    upto = F.sum("n").over(Window.partitionBy("part").orderBy("v")) + F.get(before, F.col("part"))
    ranked = ranged.select("v", "n", upto.alias("upto"))
    hit = reduce(lambda a, b: a | b, [(F.col("upto") >= k) & (F.col("upto") - F.col("n") < k) for k in places])
    found = ranked.where(hit).collect()
    return [next(r["v"] for r in found if r["upto"] - r["n"] < k <= r["upto"]) for k in places]


def customer_value_scores(priced: DataFrame, checkouts: DataFrame, scores: int = 5) -> DataFrame:
    """Each customer's recency, frequency and revenue, scored from 1 to ``scores`` (best) among all customers.

    Equal values get equal scores: a score is 1 plus the number of cut values
    that the customer exceeds, so customers need no global sort.
    """
    checkpoint_dir(priced.sparkSession)
    today = checkouts.agg(F.to_date(F.max("placed_at"))).first()[0]
    visits = checkouts.groupBy("user_id").agg(F.max("placed_at").alias("last"), F.count(F.lit(1)).alias("orders"))
    spent = priced.where("user_id is not null").groupBy("user_id").agg(F.sum("price_cents").alias("cents"))
    users = visits.join(spent, "user_id", "left").select(
        "user_id",
        F.date_diff(F.lit(today).cast("date"), F.to_date("last")).alias("recency_days"),
        "orders",
        F.coalesce("cents", F.lit(0)).cast("bigint").alias("revenue_cents"),
    ).withColumn("_recent", -F.col("recency_days")).checkpoint()
    n = users.count()

    def score(column: str) -> Column:
        if not n:
            return F.lit(1)
        cuts = smallest_at(users, column, [-(-s * n // scores) for s in range(1, scores)])
        return reduce(add, [(F.col(column) > c).cast("int") for c in cuts], F.lit(1))

    return users.select(
        "user_id", "recency_days", "orders", "revenue_cents",
        score("_recent").alias("recency_score"), score("orders").alias("frequency_score"), score("revenue_cents").alias("revenue_score"),
    )


def purchasing_trend(priced: DataFrame, checkouts: DataFrame, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Orders, revenue, new customers and customers active in the last ``active_days`` days, for every date.

    An order keeps its customer active until ``active_days`` later or the
    customer's next order day. Counting these starts and ends by date makes
    the number of active customers an exact running sum over dates.
    """
    day = F.to_date("placed_at").alias("day")
    orders = checkouts.groupBy(day).agg(F.count(F.lit(1)).alias("orders"))
    revenue = priced.where("placed_at is not null").groupBy(day).agg(F.sum("price_cents").alias("revenue_cents"))
    by_user = Window.partitionBy("user_id").orderBy("day")
    visits = checkouts.select("user_id", day).distinct().select(
        "day", F.lead("day").over(by_user).alias("next"), (F.row_number().over(by_user) == 1).cast("int").alias("new")
    )
    ends = F.least(F.date_add("day", active_days), F.col("next"))
    changes = visits.select(F.inline(F.array(
        F.struct("day", F.lit(1).alias("change"), "new"), F.struct(ends.alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("new"))
    ))).groupBy("day").agg(F.sum("change").alias("change"), F.sum("new").alias("new_customers"))
    span = checkouts.agg(F.to_date(F.min("placed_at")).alias("first"), F.to_date(F.max("placed_at")).alias("last")).where("first is not null")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    joined = dates.join(orders, "day", "left").join(revenue, "day", "left").join(changes, "day", "left")
    # One row for each date, so the running sum in one task stays small.
    active = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return joined.select("day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders", "revenue_cents", "new_customers")], active.alias("active_customers"))


def weekly_cohort_retention(checkouts: DataFrame) -> DataFrame:
    """Share of each starting week's customers who order in each later week; weeks start on Sunday."""
    date = F.to_date("placed_at")
    weeks = checkouts.select("user_id", F.date_sub(date, F.dayofweek(date) - 1).alias("week")).distinct()
    since = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    counts = since.groupBy("cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # From here on there is at most one row for each pair of weeks.
    last = weeks.agg(F.max("week").alias("last"))
    cohorts = counts.where("weeks_since = 0").select("cohort_week", F.col("active_customers").alias("cohort_size")).join(F.broadcast(last))
    length = F.floor(F.date_diff("last", "cohort_week") / 7).cast("int")
    grid = cohorts.select("cohort_week", F.explode(F.sequence(F.lit(0), length)).alias("weeks_since"), "cohort_size")
    active = F.coalesce("active_customers", F.lit(0))
    return grid.join(counts, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week", "weeks_since", "cohort_size", active.alias("active_customers"), ratio(active, F.col("cohort_size")).alias("retention")
    )


def replenishment_due(lines: DataFrame, checkouts: DataFrame, least_dates: int = 3) -> DataFrame:
    """Customers and products whose usual interval between purchases has passed since the last one."""
    today = F.broadcast(checkouts.agg(F.to_date(F.max("placed_at")).alias("today")))
    bought = lines.where("product_id is not null").select("order_id", "product_id").join(
        checkouts.select("order_id", "user_id", F.to_date("placed_at").alias("day")), "order_id"
    )
    habits = bought.distinct().groupBy("user_id", "product_id").agg(
        F.countDistinct("day").alias("purchase_dates"), F.min("day").alias("first"), F.max("day").alias("last_purchase")
    ).where(F.col("purchase_dates") >= least_dates)
    waited, span, gaps = F.date_diff("today", "last_purchase"), F.date_diff("last_purchase", "first"), F.col("purchase_dates") - 1
    return habits.join(today).where(waited * gaps >= span).select(
        "user_id", "product_id", "purchase_dates", "last_purchase", ratio(span, gaps).alias("mean_interval_days"), waited.alias("days_since_last")
    )


def purchases(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines with a product, once for each distinct (order, customer, order number) that they belong to."""
    heads = headers.select("order_id", "user_id", "order_number").distinct()
    return lines.where("product_id is not null").select("order_id", "product_id", "reordered").join(heads, "order_id")


def next_order_products(lines: DataFrame, headers: DataFrame, more_than: int = 10) -> DataFrame:
    """Products that customers add in the order right after one that held a given product."""
    held = purchases(lines, headers).groupBy("user_id", "order_number").agg(F.array_distinct(F.collect_list("product_id")).alias("items"))
    following = held.select("items", F.lead("items").over(Window.partitionBy("user_id").orderBy("order_number")).alias("next")).where("next is not null")
    bases = following.select(F.explode("items").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    steps = following.select(F.concat("items", F.array_except("next", "items")).alias("items"), F.size("items").alias("leading"))
    pairs = count_pairs(steps, more_than, directed=True).toDF("product_id", "next_product_id", "transitions")
    return pairs.join(bases, "product_id").select(
        "product_id", "next_product_id", "transitions", ratio("transitions", "baskets").alias("share")
    )


def reorder_flag_check(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """For each product, how often the delivered reorder flag agrees with the customer's own history."""
    first = F.min("order_number").over(Window.partitionBy("user_id", "product_id"))
    judged = purchases(lines, headers).select(
        "product_id", (F.col("order_number") > first).alias("again"), F.coalesce(F.col("reordered") == 1, F.lit(False)).alias("flag")
    )
    return judged.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if("flag").alias("flagged"),
        F.count_if("again").alias("true_reorders"),
        F.count_if(F.col("again") & ~F.col("flag")).alias("missed"),
        F.count_if(F.col("flag") & ~F.col("again")).alias("false_flags"),
    )


def promotion_bundles(pairs: DataFrame) -> DataFrame:
    """Two-product bundles, most frequent pair first, with no product in two bundles.

    ``pairs`` holds each unordered pair once. A pair that comes first for both
    of its products is a bundle whatever else is chosen, so each round takes
    all such pairs at once and drops the other pairs of their products. The
    result equals going through the pairs one by one.
    """
    checkpoint_dir(pairs.sparkSession)
    left = pairs.select((-F.col("items_bought_together")).alias("m"), F.col("product_id_A").alias("a"), F.col("product_id_B").alias("b")).checkpoint()
    chosen = []
    while not left.isEmpty():
        ends = left.select(F.explode(F.array("a", "b")).alias("node"), F.struct("m", "a", "b").alias("pair"))
        first = ends.groupBy("node").agg(F.min("pair").alias("pair"))
        taken = first.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).where("n = 2").select("pair.*").checkpoint()
        chosen.append(taken)
        used = taken.select(F.explode(F.array("a", "b")).alias("node")).checkpoint()
        left = left.join(used, left["a"] == used["node"], "left_anti").join(used, left["b"] == used["node"], "left_anti").checkpoint()
    return reduce(DataFrame.unionByName, chosen or [left]).select(
        F.col("a").alias("product_id_A"), F.col("b").alias("product_id_B"), (-F.col("m")).alias("items_bought_together")
    )


def segment_history(checkouts: DataFrame) -> DataFrame:
    """For each customer the periods in which their frequency segment stayed the same, and the orders placed in each.

    A segment begins with the order that reaches its number of orders, so a
    customer's first few orders tell all periods and the rest are only counted.
    Orders of one moment count together; a segment that they skip has no period.
    """
    levels = (1, MEDIUM_FREQUENCY_ORDERS, HIGH_FREQUENCY_ORDERS)
    first = top_k_per_group(checkouts.select("user_id", "placed_at"), ["user_id"], [F.asc("placed_at")], levels[-1])
    times = first.groupBy("user_id").agg(F.array_sort(F.collect_list("placed_at")).alias("times"))
    start = lambda n: F.get("times", F.lit(n - 1))
    starts = F.array(*(F.struct(F.lit(n).alias("reached"), start(n).alias("valid_from"), F.size(F.filter("times", lambda t: t < start(n))).alias("before")) for n in levels))
    periods = times.join(checkouts.groupBy("user_id").agg(F.count("*").alias("total")), "user_id").select("user_id", "total", F.explode(starts).alias("p"))
    periods = periods.select("user_id", "total", "p.*").where("valid_from is not null")
    later = Window.partitionBy("user_id").orderBy("reached")
    told = periods.withColumn("valid_to", F.lead("valid_from").over(later)).withColumn("upto", F.coalesce(F.lead("before").over(later), F.col("total")))
    return told.where("valid_to is null or valid_to > valid_from").select(
        "user_id", segment("reached").alias("user_segment"), "valid_from", "valid_to", (F.col("upto") - F.col("before")).cast("bigint").alias("orders")
    )
