"""Stock and shelves: demand forecasts, effects of price changes, substitutes and the order of aisles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.joins import hot_key_side, top_k_per_group
from larder.operators.basket import PAIR_MIN_ORDERS, category_pair_affinity, mirror
from larder.operators.sales import placed_lines
from larder.session import checkpoint_dir

# Numbers of past weeks whose mean may forecast the next one.
SPANS = (1, 2, 3, 4, 6, 8, 12, 16, 26, 52)
# Earlier weeks on which a forecast's span is chosen.
TRIAL_WEEKS = 4
# Aisles of one store; the walk through them is planned in one place.
MAX_AISLES = 5_000


def _seconds(time: Column) -> Column:
    """Seconds since 1970 of a time without zone, whatever the session's zone."""
    return F.date_diff(time, F.lit("1970-01-01").cast("date")) * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), time).cast("double")


def price_change_effect(lines: DataFrame, checkouts: DataFrame, prices: DataFrame) -> DataFrame:
    """Units a day of each product before and after each change of its price.

    A price period lasts until the price really changes, within the dates that
    ``checkouts`` spans. A product's periods travel as one array, so a line
    meets one row and no range join is needed.
    """
    placed_on = lambda side: F.to_date(side("placed_at"))
    span = F.broadcast(checkouts.agg(placed_on(F.min).cast("timestamp_ntz").alias("first"), F.date_add(placed_on(F.max), 1).cast("timestamp_ntz").alias("end")))
    # Of all entries from before the span, the last one holds at its start.
    valid = prices.join(span, prices["valid_from"] < span["end"]).groupBy("product_id", "end", F.greatest("valid_from", "first").alias("start")).agg(
        F.max_by("price_cents", F.struct("valid_from", "price_id")).alias("cents")
    )
    by_start = Window.partitionBy("product_id").orderBy("start")
    changes = valid.withColumn("before", F.lag("cents").over(by_start)).where("before is null or before <> cents")
    periods = changes.select("product_id", "start", "before", "cents", F.coalesce(F.lead("start").over(by_start), "end").alias("until"))
    starts = periods.groupBy("product_id").agg(F.collect_list("start").alias("starts"))
    sold = placed_lines(lines, checkouts).where("placed_at is not null").select("product_id", "placed_at").join(hot_key_side(starts, made_of=prices), "product_id")
    units = sold.groupBy("product_id", F.array_max(F.filter("starts", lambda s: s <= F.col("placed_at"))).alias("start")).agg(F.count(F.lit(1)).alias("units"))
    days = (_seconds(F.col("until")) - _seconds(F.col("start"))) / 86400
    daily = periods.join(units, ["product_id", "start"], "left").withColumn("daily", F.coalesce("units", F.lit(0)) / days)
    return daily.withColumn("daily_before", F.lag("daily").over(by_start)).where("before is not null").select(
        "product_id",
        F.col("start").alias("changed_at"),
        F.col("before").alias("old_price_cents"),
        F.col("cents").alias("new_price_cents"),
        F.col("daily_before").alias("old_units_per_day"),
        F.col("daily").alias("new_units_per_day"),
    )


def product_substitutes(lines: DataFrame, headers: DataFrame, products: DataFrame, k: int = 5, more_than: int = PAIR_MIN_ORDERS) -> DataFrame:
    """Each product's k most frequent substitutes: products of its aisle that customers bought too, but never in one order.

    Customers who bought both, less those who had both in one order, are those
    who switch. A customer's orders of one aisle are brought together before pairs
    are built, each pair once, so pairs are counted where they are made and their
    number is bounded by the aisle and not by the customer's orders.
    """
    aisles = products.where("aisle_id is not null").select("product_id", "aisle_id").distinct()
    held = lines.select("order_id", "product_id").join(headers.select("order_id", "user_id").distinct(), "order_id").join(hot_key_side(aisles), "product_id")
    orders = held.groupBy("user_id", "aisle_id", "order_id").agg(F.array_sort(F.collect_set("product_id")).alias("order"))
    users = orders.groupBy("user_id", "aisle_id").agg(
        F.collect_set(F.when(F.size("order") > 1, F.col("order"))).alias("orders"), F.array_distinct(F.flatten(F.collect_set("order"))).alias("items")
    )
    first = users.where(F.size("items") > 1).select("orders", "items", F.explode("items").alias("product_id_A"))
    # What the customer had in one order with the first product, each once.
    beside = F.array_distinct(F.flatten(F.filter("orders", lambda order: F.array_contains(order, F.col("product_id_A")))))
    after = F.filter("items", lambda item: item > F.col("product_id_A"))
    apart = first.select("product_id_A", F.array_except(after, beside).alias("apart"), F.array_intersect(after, beside).alias("beside"))
    listed = lambda side, together: F.transform(side, lambda item: F.struct(item.alias("product_id_B"), F.lit(together).alias("together")))
    pairs = apart.select("product_id_A", F.inline(F.concat(listed("apart", 0), listed("beside", 1))))
    counts = pairs.groupBy("product_id_A", "product_id_B").agg(F.sum(1 - F.col("together")).alias("switchers"), F.sum("together").alias("together"))
    ranked = top_k_per_group(mirror(counts.where(F.col("switchers") > more_than)), ["product_id_A"], [F.desc("switchers"), F.asc("product_id_B")], k)
    return ranked.select(F.col("product_id_A").alias("product_id"), F.col("rank").cast("int").alias("rank"), F.col("product_id_B").alias("substitute_id"), "switchers", "together")


def walk(orders: dict[str, int], together: dict[tuple[str, str], int]) -> list[tuple[str, Fraction | None]]:
    """Aisles from the most visited one on, each followed by the one whose visitors most often come from it, with that share."""
    left, path, share = sorted(orders), [], None
    while left:
        if path:
            shares = {b: Fraction(together.get((path[-1][0], b), 0), orders[b]) for b in left}
            best = max(left, key=shares.get)
            share = shares[best]
        else:
            best = max(left, key=orders.get)
        left.remove(best)
        path.append((best, share))
    return path


def shelf_layout(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The aisles in one walking order, so that aisles bought from together lie next to each other.

    Orders are counted by aisle and pair of aisles in Spark. The walk needs
    only these counts, and refuses more than ``MAX_AISLES`` aisles.
    """
    spark = lines.sparkSession
    known = products.where("aisle <> 'Unknown'").select("product_id", "aisle")
    sold = lines.where("order_id is not null").join(known, "product_id")
    orders = {r["aisle"]: r["orders"] for r in sold.groupBy("aisle").agg(F.countDistinct("order_id").alias("orders")).limit(MAX_AISLES + 1).collect()}
    if len(orders) > MAX_AISLES:
        raise ValueError(f"more than {MAX_AISLES} aisles")
    together = {(r["aisle_a"], r["aisle_b"]): r["orders"] for r in category_pair_affinity(lines, known).collect()}
    rows = [(i, aisle, orders[aisle], None if share is None else float(share)) for i, (aisle, share) in enumerate(walk(orders, together), 1)]
    return spark.createDataFrame(rows, "position int, aisle string, orders bigint, share_with_previous double")


def demand_forecast(lines: DataFrame, checkouts: DataFrame, past_weeks: int = 4) -> DataFrame:
    """Units of each product expected in the coming week and in each of the last ``past_weeks``, with what was bought.

    A forecast is the mean of a product's last weeks, scaled to the store's
    sales: as they were in these weeks, as in the last one, or carried on by its
    change. How many weeks count and which scale holds is chosen for each forecast
    week by the error over all products on the weeks before it, the last one weighing most, so nothing bought
    in or after a week changes its forecast. Weeks are numbered backwards: 0 ends
    on the latest date, -1 is the coming one.
    """
    checkpoint_dir(lines.sparkSession)
    first, today = checkouts.agg(F.to_date(F.min("placed_at")), F.to_date(F.max("placed_at"))).first()
    schema = "week_start date, product_id bigint, forecast_units double, actual_units bigint"
    if today is None:
        return lines.sparkSession.createDataFrame([], schema)
    full = ((today - first).days + 1) // 7
    sold = placed_lines(lines, checkouts).where("product_id is not null and placed_at is not null")
    week = F.floor(F.date_diff(F.lit(today), F.to_date("placed_at")) / 7).cast("int")
    weekly = sold.groupBy("product_id", week.alias("week")).agg(F.count(F.lit(1)).alias("units"))
    # One entry for each week in which the product was bought.
    series = weekly.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("units"), F.max("week").alias("oldest")).checkpoint()

    totals = {r["week"]: r["units"] for r in weekly.groupBy("week").agg(F.sum("units").alias("units")).collect()}

    def scales(week: int, span: int) -> list[float]:
        """Factors for the mean of the ``span`` weeks before ``week``."""
        last, before = totals.get(week + 1, 0), totals.get(week + 2, 0)
        usual = sum(totals.get(w, 0) for w in range(week + 1, week + 1 + span)) / span
        level = last / usual if usual else 1.0
        return [1.0, level, level * min(last / before, 2.0) if before else level]

    spans = lambda week: [span for span in SPANS if week + span < full]
    units = lambda week: F.coalesce(F.try_element_at("units", week), F.lit(0))
    target, span = F.col("target"), F.col("span")
    mean = F.aggregate(F.sequence(target + 1, target + span), F.lit(0).cast("bigint"), lambda total, w: total + units(w)) / span

    trials = [F.struct(F.lit(w).alias("target"), F.lit(s).alias("span"), F.array(*map(F.lit, scales(w, s))).alias("scales")) for w in range(past_weeks + TRIAL_WEEKS) for s in spans(w)]
    errors = {}
    if trials:
        tried = series.select("units", "oldest", F.inline(F.array(*trials))).where("oldest > target").select("target", "span", "scales", mean.alias("mean"), units(target).alias("actual"))
        error = lambda kind: F.sum(F.abs(F.col("mean") * F.get("scales", F.lit(kind)) - F.col("actual")))
        errors = {(r[0], r[1], kind): r[2 + kind] for r in tried.groupBy("target", "span").agg(*map(error, range(3))).collect() for kind in range(3)}

    def chosen(week: int) -> tuple[int, int]:
        later = range(TRIAL_WEEKS)
        seen = {(s, kind): [errors[week + 1 + i, s, kind] / 3**i for i in later if (week + 1 + i, s, kind) in errors] for s in spans(week) for kind in range(3)}
        # Only ways tried on as many weeks can be compared.
        most = max(map(len, seen.values()), default=0)
        return min((way for way in seen if len(seen[way]) == most), key=lambda way: sum(seen[way]), default=(1, 0))

    plans = []
    for week in range(-1, past_weeks):
        usual, kind = chosen(week)
        plans.append(F.struct(F.lit(week).alias("target"), F.lit(usual).alias("span"), F.lit(scales(week, usual)[kind]).alias("scale")))
    return series.select("product_id", "units", "oldest", F.inline(F.array(*plans))).where("oldest > target").select(
        F.date_sub(F.lit(today), target * 7 + 6).alias("week_start"),
        "product_id",
        (mean * F.col("scale")).alias("forecast_units"),
        F.when(target >= 0, units(target)).cast("bigint").alias("actual_units"),
    )
