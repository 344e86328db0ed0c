"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant is a self-contained query over the six delivered tables,
registered as views under their own names. Tests run it in DuckDB and
compare its rows with the Spark job of the same name. The SQL states the
result plainly (self-joins, window functions) rather than the scale-safe
plan the Spark jobs use.
"""

from __future__ import annotations

from larder.functions.columns import DECIMAL_PATTERN, NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def clean_expr(col: str, length: int) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE substr({col}, 1, {length}) END"


GAP_EXPR = (
    "CASE WHEN regexp_full_match(trim(days_since_prior_order), '"
    + DECIMAL_PATTERN.removeprefix("^").removesuffix(r"\z")
    + "') AND isfinite(TRY_CAST(trim(days_since_prior_order) AS DOUBLE)) "
    "THEN TRY_CAST(trim(days_since_prior_order) AS DOUBLE) END"
)

CATEGORY_EXPR = (
    "CAST(CASE lower(rtrim({c})) WHEN 'prior' THEN 1 WHEN 'train' THEN 2 WHEN 'test' THEN 3 ELSE 0 END AS SMALLINT)"
)

SLOT_KEY = "CAST(order_dow * 100 + order_hour_of_day AS SMALLINT)"

_TIME_OF_DAY = (
    "CASE WHEN order_hour_of_day BETWEEN 6 AND 11 THEN 'Morning' "
    "WHEN order_hour_of_day BETWEEN 12 AND 17 THEN 'Afternoon' "
    "WHEN order_hour_of_day BETWEEN 18 AND 22 THEN 'Evening' ELSE 'Night' END"
)

SEGMENT_EXPR = (
    "CASE WHEN total_lifetime_orders >= 10 THEN 'High Frequency' "
    "WHEN total_lifetime_orders >= 5 THEN 'Medium Frequency' ELSE 'Low Frequency' END"
)

# Common table expressions reused by several queries.
LINES_CTE = """lines AS (
    SELECT order_id, product_id, add_to_cart_order, reordered, delivered_at FROM order_products__prior
    UNION ALL
    SELECT order_id, product_id, add_to_cart_order, reordered, delivered_at FROM order_products__train
)"""

BASKET_CTE = """basket AS (
    SELECT DISTINCT order_id, product_id FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)"""

ORDERS_CTE = f"""o AS (
    SELECT order_id, user_id, {clean_expr('eval_set', 50)} AS eval_set, order_number, order_dow,
           order_hour_of_day, {GAP_EXPR} AS gap, delivered_at
    FROM order_headers
)"""

DIM_PRODUCTS_CTE = f"""dp AS (
    SELECT p.product_id, p.product_name,
           substr(coalesce(d.department, 'Unknown'), 1, 100) AS department,
           substr(coalesce(a.aisle, 'Unknown'), 1, 100) AS aisle
    FROM (SELECT product_id, {clean_expr('product_name', 500)} AS product_name, aisle_id, department_id FROM products) p
    LEFT JOIN (SELECT department_id, {clean_expr('department', 255)} AS department FROM departments) d
      ON p.department_id = d.department_id
    LEFT JOIN (SELECT aisle_id, {clean_expr('aisle', 255)} AS aisle FROM aisles) a
      ON p.aisle_id = a.aisle_id
)"""

ITEMS_CTE = f"""items AS (
    SELECT l.order_id, o.user_id, {SLOT_KEY.replace('order_dow', 'o.order_dow').replace('order_hour_of_day', 'o.order_hour_of_day')} AS time_slot_id,
           l.product_id, l.add_to_cart_order, l.reordered, o.order_number
    FROM lines l JOIN order_headers o ON l.order_id = o.order_id
)"""

_SLOTS = f"""slots AS (
    SELECT {SLOT_KEY} AS time_slot_id, CAST(order_dow AS SMALLINT) AS order_dow,
           CAST(order_hour_of_day AS SMALLINT) AS order_hour_of_day,
           CASE WHEN order_dow IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
           {_TIME_OF_DAY} AS time_of_day_name
    FROM (SELECT DISTINCT order_dow, order_hour_of_day FROM order_headers)
)"""

PAIRS_CTE = """pairs AS (
    SELECT a.product_id AS product_id_A, b.product_id AS product_id_B, count(*) AS items_bought_together
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2 HAVING count(*) > 10
)"""

USERS_CTE = f"""users AS (
    SELECT user_id, count(DISTINCT order_id) AS total_lifetime_orders,
           CAST(max(order_number) AS INTEGER) AS max_order_sequence,
           avg(gap) AS avg_days_between_orders, min(gap) AS min_days_between_orders,
           max(gap) AS max_days_between_orders, count(gap) AS orders_with_gap_data
    FROM o GROUP BY user_id
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


DIM_PRODUCTS = with_ctes(DIM_PRODUCTS_CTE) + "SELECT product_id, product_name, department, aisle FROM dp"

DIM_PRODUCTS_V1 = f"""
SELECT p.product_id, p.product_name, d.department, a.aisle
FROM (SELECT product_id, {clean_expr('product_name', 500)} AS product_name, aisle_id, department_id FROM products) p
LEFT JOIN (SELECT department_id, {clean_expr('department', 255)} AS department FROM departments) d
  ON p.department_id = d.department_id
LEFT JOIN (SELECT aisle_id, {clean_expr('aisle', 255)} AS aisle FROM aisles) a ON p.aisle_id = a.aisle_id
"""

DIM_TIME_SLOT = with_ctes(_SLOTS) + "SELECT * FROM slots"

DIM_TIME_SLOT_V1 = with_ctes(_SLOTS.replace("IN (0, 6)", "IN (0, 1)")) + "SELECT * FROM slots"

DIM_USERS = with_ctes(ORDERS_CTE, USERS_CTE) + f"SELECT *, {SEGMENT_EXPR} AS user_segment FROM users"

DIM_USERS_V1 = """
SELECT user_id, count(DISTINCT order_id) AS total_lifetime_orders, CAST(max(order_number) AS INTEGER) AS max_order_sequence
FROM order_headers GROUP BY user_id
"""

FACT_ORDERS = with_ctes(ORDERS_CTE) + f"""
SELECT order_id, user_id, {SLOT_KEY} AS time_slot_id, {CATEGORY_EXPR.format(c='eval_set')} AS order_category_id,
       CAST(order_number AS INTEGER) AS order_number, gap AS days_since_prior_order
FROM o
"""

FACT_ORDER_ITEMS = with_ctes(LINES_CTE, ITEMS_CTE) + """
SELECT order_id, user_id, time_slot_id, product_id, add_to_cart_order, reordered FROM items
"""

FACT_ORDER_ITEMS_V1 = with_ctes(LINES_CTE, ORDERS_CTE) + f"""
SELECT l.order_id, o.user_id, l.product_id,
       CAST(o.order_dow * 100 + o.order_hour_of_day AS SMALLINT) AS time_slot_id,
       o.eval_set, CAST(o.order_number AS INTEGER) AS order_number, o.gap AS days_since_prior_order,
       l.add_to_cart_order, l.reordered
FROM lines l JOIN o ON l.order_id = o.order_id
"""

MARKET_BASKET_PAIRS = with_ctes(LINES_CTE, BASKET_CTE, PAIRS_CTE) + "SELECT * FROM pairs"

COMPANION_LOOKUP = with_ctes(LINES_CTE, BASKET_CTE, PAIRS_CTE, DIM_PRODUCTS_CTE) + """
SELECT dp.product_name AS companion_product, p.items_bought_together AS times_bought_together
FROM pairs p JOIN dp ON p.product_id_B = dp.product_id
WHERE p.product_id_A = (SELECT product_id FROM dp WHERE lower(rtrim(product_name)) = lower('Sunnyvale Ripe Banana Bunch'))
ORDER BY p.items_bought_together DESC, p.product_id_B
LIMIT 10
"""

_BASKET_STATS = """n_all AS (SELECT count(DISTINCT order_id) AS n FROM basket),
n_a AS (SELECT product_id, count(*) AS n FROM basket GROUP BY product_id)"""

ASSOCIATION_RULES = with_ctes(LINES_CTE, BASKET_CTE, PAIRS_CTE, _BASKET_STATS) + """
SELECT p.product_id_A, p.product_id_B, p.items_bought_together,
       p.items_bought_together / n_all.n AS support,
       p.items_bought_together / a.n AS confidence,
       p.items_bought_together * n_all.n / (a.n * b.n) AS lift
FROM pairs p, n_all, n_a a, n_a b
WHERE a.product_id = p.product_id_A AND b.product_id = p.product_id_B
"""

ALL_PRODUCT_COMPANIONS = with_ctes(LINES_CTE, BASKET_CTE, PAIRS_CTE) + """
SELECT product_id, CAST(rank AS INTEGER) AS rank, companion_id, times_bought_together FROM (
    SELECT product_id_A AS product_id, product_id_B AS companion_id, items_bought_together AS times_bought_together,
           row_number() OVER (PARTITION BY product_id_A ORDER BY items_bought_together DESC, product_id_B) AS rank
    FROM pairs
) WHERE rank <= 10
"""

ITEM_DEEP_DIVE = with_ctes(LINES_CTE, BASKET_CTE, PAIRS_CTE, DIM_PRODUCTS_CTE, ITEMS_CTE) + """,
stats AS (
    SELECT product_id, count(*) AS units, count(DISTINCT user_id) AS buyers,
           sum(reordered) AS reorders, avg(add_to_cart_order) AS avg_cart_position
    FROM items WHERE product_id IS NOT NULL GROUP BY product_id
),
ranked AS (
    SELECT product_id_A, product_id_B,
           row_number() OVER (PARTITION BY product_id_A ORDER BY items_bought_together DESC, product_id_B) AS rn
    FROM pairs
),
top AS (SELECT product_id_A AS product_id, list(product_id_B ORDER BY rn) AS top_companions FROM ranked WHERE rn <= 5 GROUP BY 1)
SELECT dp.product_id, dp.product_name, coalesce(s.units, 0) AS units, coalesce(s.buyers, 0) AS buyers,
       CASE WHEN coalesce(s.units, 0) > 0 THEN coalesce(s.reorders, 0) / s.units END AS reorder_rate,
       s.avg_cart_position, coalesce(t.top_companions, []::BIGINT[]) AS top_companions
FROM dp LEFT JOIN stats s ON dp.product_id = s.product_id LEFT JOIN top t ON dp.product_id = t.product_id
"""

AISLE_PAIR_AFFINITY = with_ctes(LINES_CTE, DIM_PRODUCTS_CTE) + """,
oa AS (
    SELECT DISTINCT l.order_id, dp.aisle FROM lines l JOIN dp ON l.product_id = dp.product_id
    WHERE l.order_id IS NOT NULL
)
SELECT a.aisle AS aisle_a, b.aisle AS aisle_b, count(*) AS orders
FROM oa a JOIN oa b ON a.order_id = b.order_id AND a.aisle <> b.aisle
GROUP BY 1, 2
"""

DEPARTMENT_BASKET_MIX = with_ctes(LINES_CTE, DIM_PRODUCTS_CTE) + """,
od AS (
    SELECT DISTINCT l.order_id, dp.department FROM lines l JOIN dp ON l.product_id = dp.product_id
    WHERE l.order_id IS NOT NULL
),
k AS (SELECT order_id, count(*) AS k FROM od GROUP BY order_id)
SELECT od.department, count(*) AS baskets, count(*) / (SELECT count(*) FROM k) AS basket_share, avg(k.k) AS avg_departments
FROM od JOIN k ON od.order_id = k.order_id GROUP BY od.department
"""

PRODUCT_TRIPLES = with_ctes(LINES_CTE, BASKET_CTE) + """
SELECT a.product_id AS product_id_1, b.product_id AS product_id_2, c.product_id AS product_id_3, count(*) AS orders
FROM basket a
JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN basket c ON a.order_id = c.order_id AND b.product_id < c.product_id
GROUP BY 1, 2, 3 HAVING count(*) > 10
"""

BASKET_SIZE_DISTRIBUTION = with_ctes(LINES_CTE) + """
SELECT basket_size, count(*) AS orders, CAST(sum(line_rows) AS BIGINT) AS line_rows FROM (
    SELECT order_id, count(DISTINCT product_id) AS basket_size, count(*) AS line_rows
    FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id
) GROUP BY basket_size
"""

HOT_PRODUCT_CROSS_SELL = with_ctes(LINES_CTE, BASKET_CTE, _BASKET_STATS) + """,
anchor AS (SELECT product_id, n FROM n_a ORDER BY n DESC, product_id LIMIT 1),
together AS (
    SELECT b.product_id, count(*) AS together
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    WHERE a.product_id = (SELECT product_id FROM anchor)
    GROUP BY b.product_id
)
SELECT (SELECT product_id FROM anchor) AS anchor_id, t.product_id AS companion_id, t.together,
       t.together / (SELECT n FROM anchor) AS share_of_anchor,
       t.together * (SELECT n FROM n_all) / ((SELECT n FROM anchor) * nb.n) AS lift
FROM together t JOIN n_a nb ON t.product_id = nb.product_id
"""

FIRST_IN_CART_PRODUCTS = with_ctes(LINES_CTE, ITEMS_CTE, DIM_PRODUCTS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY first_in_cart DESC, s.product_id) AS INTEGER) AS rank, s.product_id,
       dp.product_name, first_in_cart, units, first_in_cart / units AS first_in_cart_share
FROM (
    SELECT product_id, count(*) FILTER (WHERE add_to_cart_order = 1) AS first_in_cart, count(*) AS units
    FROM items WHERE product_id IS NOT NULL GROUP BY product_id
) s LEFT JOIN dp ON s.product_id = dp.product_id
WHERE first_in_cart > 0
ORDER BY first_in_cart DESC, s.product_id LIMIT 10
"""

REORDER_RATE_BY_PRODUCT = with_ctes(LINES_CTE, ITEMS_CTE) + """
SELECT product_id, count(*) AS units, CAST(coalesce(sum(reordered), 0) AS BIGINT) AS reorders,
       coalesce(sum(reordered), 0) / count(*) AS reorder_rate
FROM items WHERE product_id IS NOT NULL GROUP BY product_id
"""


def _reorder_rate_by(level: str) -> str:
    return with_ctes(LINES_CTE, ITEMS_CTE, DIM_PRODUCTS_CTE) + f"""
SELECT dp.{level}, count(*) AS units, CAST(coalesce(sum(reordered), 0) AS BIGINT) AS reorders,
       coalesce(sum(reordered), 0) / count(*) AS reorder_rate
FROM items JOIN dp ON items.product_id = dp.product_id GROUP BY dp.{level}
"""


REORDER_RATE_BY_AISLE = _reorder_rate_by("aisle")
REORDER_RATE_BY_DEPARTMENT = _reorder_rate_by("department")

TEMPORAL_DEMAND = with_ctes(_SLOTS) + f"""
SELECT s.day_type, s.time_of_day_name, count(DISTINCT o.order_id) AS orders,
       count(DISTINCT s.order_dow) AS weekdays,
       count(DISTINCT o.order_id) / count(DISTINCT s.order_dow) AS orders_per_weekday
FROM order_headers o JOIN slots s ON {SLOT_KEY.replace('order_dow', 'o.order_dow').replace('order_hour_of_day', 'o.order_hour_of_day')} = s.time_slot_id
GROUP BY 1, 2
"""

DEPARTMENT_BY_DAYPART = with_ctes(LINES_CTE, ITEMS_CTE, DIM_PRODUCTS_CTE, _SLOTS) + """
SELECT department, time_of_day_name, units, reorders, reorders / units AS reorder_rate,
       units / sum(units) OVER (PARTITION BY department) AS share_of_department
FROM (
    SELECT dp.department, s.time_of_day_name, count(*) AS units, CAST(coalesce(sum(i.reordered), 0) AS BIGINT) AS reorders
    FROM items i JOIN dp ON i.product_id = dp.product_id JOIN slots s ON i.time_slot_id = s.time_slot_id
    GROUP BY 1, 2
)
"""

AISLE_BY_HOUR = with_ctes(LINES_CTE, ITEMS_CTE, DIM_PRODUCTS_CTE, _SLOTS) + """
SELECT aisle, order_hour_of_day, units, reorders / units AS reorder_rate,
       units / sum(units) OVER (PARTITION BY aisle) AS share_of_aisle
FROM (
    SELECT dp.aisle, s.order_hour_of_day, count(*) AS units, coalesce(sum(i.reordered), 0) AS reorders
    FROM items i JOIN dp ON i.product_id = dp.product_id JOIN slots s ON i.time_slot_id = s.time_slot_id
    GROUP BY 1, 2
)
"""

EXECUTIVE_KPIS = with_ctes(LINES_CTE, ITEMS_CTE, ORDERS_CTE) + """
SELECT (SELECT count(DISTINCT order_id) FROM o) AS total_orders,
       (SELECT count(DISTINCT user_id) FROM o) AS total_users,
       count(*) AS total_units,
       count(DISTINCT product_id) AS products_sold,
       count(*) / count(DISTINCT order_id) AS units_per_order,
       coalesce(sum(reordered), 0) / count(*) AS reorder_rate,
       (SELECT avg(gap) FROM o) AS avg_days_between_orders
FROM items
"""

_USER_LINES = """ul AS (
    SELECT user_id, count(*) AS units, count(DISTINCT product_id) AS distinct_products,
           coalesce(sum(reordered), 0) AS reorders
    FROM items GROUP BY user_id
)"""

CUSTOMER_360 = with_ctes(LINES_CTE, ITEMS_CTE, ORDERS_CTE, USERS_CTE, _USER_LINES) + f"""
SELECT u.*, {SEGMENT_EXPR} AS user_segment, coalesce(ul.units, 0) AS units,
       coalesce(ul.distinct_products, 0) AS distinct_products,
       CASE WHEN coalesce(ul.units, 0) > 0 THEN ul.reorders / ul.units END AS reorder_rate
FROM users u LEFT JOIN ul ON u.user_id = ul.user_id
"""

SEGMENT_SUMMARY = with_ctes(LINES_CTE, ITEMS_CTE, ORDERS_CTE, USERS_CTE, _USER_LINES) + f""",
seg AS (SELECT user_id, total_lifetime_orders, {SEGMENT_EXPR} AS user_segment FROM users)
SELECT seg.user_segment, count(*) AS users, CAST(sum(total_lifetime_orders) AS BIGINT) AS orders,
       CAST(sum(coalesce(ul.units, 0)) AS BIGINT) AS units,
       CASE WHEN sum(coalesce(ul.units, 0)) > 0 THEN sum(coalesce(ul.reorders, 0)) / sum(coalesce(ul.units, 0)) END AS reorder_rate,
       (SELECT avg(gap) FROM o JOIN seg s2 ON o.user_id = s2.user_id WHERE s2.user_segment = seg.user_segment) AS avg_days_between_orders
FROM seg LEFT JOIN ul ON seg.user_id = ul.user_id GROUP BY seg.user_segment
"""

LAPSING_CUSTOMERS = with_ctes(ORDERS_CTE) + """,
m AS (SELECT user_id, max(order_number) AS mx FROM o GROUP BY user_id),
latest AS (
    SELECT o.user_id, any_value(o.order_number) AS latest_order_number, any_value(o.gap) AS latest_gap, count(*) AS n
    FROM o JOIN m ON o.user_id = m.user_id AND o.order_number = m.mx GROUP BY o.user_id
),
earlier AS (
    SELECT o.user_id, avg(o.gap) AS earlier_avg_gap FROM o JOIN m ON o.user_id = m.user_id AND o.order_number < m.mx
    GROUP BY o.user_id
)
SELECT l.user_id, CAST(l.latest_order_number AS INTEGER) AS latest_order_number, l.latest_gap, e.earlier_avg_gap,
       CASE WHEN e.earlier_avg_gap <> 0 THEN l.latest_gap / e.earlier_avg_gap END AS ratio
FROM latest l JOIN earlier e ON l.user_id = e.user_id
WHERE l.n = 1 AND l.latest_gap IS NOT NULL AND e.earlier_avg_gap IS NOT NULL AND l.latest_gap > 2 * e.earlier_avg_gap
"""


def _best_sellers(level: str) -> str:
    return with_ctes(LINES_CTE, ITEMS_CTE, DIM_PRODUCTS_CTE) + f"""
SELECT {level}, CAST(rank AS INTEGER) AS rank, product_id, product_name, units, share_of_{level} FROM (
    SELECT dp.{level}, dp.product_id, dp.product_name, count(*) AS units,
           count(*) / sum(count(*)) OVER (PARTITION BY dp.{level}) AS share_of_{level},
           row_number() OVER (PARTITION BY dp.{level} ORDER BY count(*) DESC, dp.product_id) AS rank
    FROM items JOIN dp ON items.product_id = dp.product_id
    GROUP BY dp.{level}, dp.product_id, dp.product_name
) WHERE rank <= 5
"""


BEST_SELLERS_BY_DEPARTMENT = _best_sellers("department")
BEST_SELLERS_BY_AISLE = _best_sellers("aisle")

ORDERS_PER_TIME_SLOT = with_ctes(_SLOTS) + f"""
SELECT s.*, count(DISTINCT o.order_id) AS orders,
       count(DISTINCT o.order_id) / (SELECT count(DISTINCT order_id) FROM order_headers) AS share
FROM slots s JOIN order_headers o ON {SLOT_KEY.replace('order_dow', 'o.order_dow').replace('order_hour_of_day', 'o.order_hour_of_day')} = s.time_slot_id
GROUP BY ALL
"""

REORDER_RATE_BY_ORDER_NUMBER = with_ctes(LINES_CTE, ITEMS_CTE) + """
SELECT CAST(order_number AS INTEGER) AS order_number, count(DISTINCT order_id) AS orders, count(*) AS units,
       count(*) / count(DISTINCT order_id) AS units_per_order, coalesce(sum(reordered), 0) / count(*) AS reorder_rate
FROM items GROUP BY order_number
"""

DAYS_BETWEEN_ORDERS_DISTRIBUTION = with_ctes(ORDERS_CTE) + """
SELECT gap AS days, count(*) AS orders, count(*) / (SELECT count(*) FROM o) AS share FROM o GROUP BY gap
"""

USER_PRODUCT_HISTORY = with_ctes(LINES_CTE, ITEMS_CTE) + """
SELECT user_id, product_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(min(order_number) AS INTEGER) AS first_order_number, CAST(max(order_number) AS INTEGER) AS last_order_number,
       CAST(coalesce(sum(reordered), 0) AS BIGINT) AS reorders
FROM items WHERE product_id IS NOT NULL GROUP BY user_id, product_id
"""

DEPARTMENT_SHARE_BY_SEGMENT = with_ctes(LINES_CTE, ITEMS_CTE, ORDERS_CTE, USERS_CTE, DIM_PRODUCTS_CTE) + f"""
SELECT user_segment, department, units, units / sum(units) OVER (PARTITION BY user_segment) AS share_of_segment FROM (
    SELECT {SEGMENT_EXPR} AS user_segment, dp.department, count(*) AS units
    FROM items i JOIN users u ON i.user_id = u.user_id JOIN dp ON i.product_id = dp.product_id
    GROUP BY 1, 2
)
"""

KEY_VIOLATIONS = """
SELECT 'products' AS table_name, 'product_id' AS column_name, NULL::VARCHAR AS key_value, 'null' AS problem, count(*) AS occurrences
FROM products WHERE product_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'products', 'product_id', CAST(product_id AS VARCHAR), 'repeated', count(*) FROM products
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'order_headers', c, NULL, 'null', n FROM (
    SELECT 'order_id' AS c, count(*) FILTER (WHERE order_id IS NULL) AS n FROM order_headers
    UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM order_headers
    UNION ALL SELECT 'order_dow', count(*) FILTER (WHERE order_dow IS NULL) FROM order_headers
    UNION ALL SELECT 'order_hour_of_day', count(*) FILTER (WHERE order_hour_of_day IS NULL) FROM order_headers
) WHERE n > 0
UNION ALL
SELECT 'order_headers', 'order_id', CAST(order_id AS VARCHAR), 'repeated', count(*) FROM order_headers
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_headers', 'time_slot_id', CAST(slot AS VARCHAR), 'collision', count(*) FROM (
    SELECT order_dow * 100 + order_hour_of_day AS slot, order_dow, order_hour_of_day FROM order_headers
    WHERE order_dow IS NOT NULL AND order_hour_of_day IS NOT NULL
) GROUP BY slot HAVING count(DISTINCT (order_dow, order_hour_of_day)) > 1
"""

_PROFILE_COLUMNS = {
    "aisles": [("aisle_id", "bigint"), ("aisle", "string")],
    "departments": [("department_id", "bigint"), ("department", "string")],
    "products": [("product_id", "bigint"), ("product_name", "string"), ("aisle_id", "bigint"), ("department_id", "bigint")],
    "order_headers": [
        ("order_id", "bigint"),
        ("user_id", "bigint"),
        ("eval_set", "string"),
        ("order_number", "int"),
        ("order_dow", "smallint"),
        ("order_hour_of_day", "smallint"),
        ("days_since_prior_order", "string"),
        ("delivered_at", "timestamp_ntz"),
    ],
    "order_products__prior": [
        ("order_id", "bigint"),
        ("product_id", "bigint"),
        ("add_to_cart_order", "int"),
        ("reordered", "smallint"),
        ("delivered_at", "timestamp_ntz"),
    ],
}
_PROFILE_COLUMNS["order_products__train"] = _PROFILE_COLUMNS["order_products__prior"]

TABLE_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, count({c}) AS non_null, count(*) AS rows FROM {t}"
    for t, cols in _PROFILE_COLUMNS.items()
    for c, ty in cols
)

ORPHAN_LINE_REPORT = """
WITH l AS (
    SELECT 'prior' AS source, * FROM order_products__prior UNION ALL SELECT 'train', * FROM order_products__train
),
flagged AS (
    SELECT source, delivered_at, order_id,
           CASE WHEN order_id IS NULL THEN 'null_order'
                WHEN order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) THEN 'unknown_order' END AS op,
           CASE WHEN product_id IS NULL THEN 'null_product'
                WHEN product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product' END AS pp
    FROM l
),
problems AS (
    SELECT source, delivered_at, order_id, op AS problem FROM flagged WHERE op IS NOT NULL
    UNION ALL
    SELECT source, delivered_at, order_id, pp FROM flagged WHERE pp IS NOT NULL
)
SELECT source, delivered_at, problem, count(*) AS lines, count(DISTINCT order_id) AS orders FROM problems GROUP BY ALL
"""

REPEATED_LINE_REPORT = """
WITH l AS (
    SELECT 'prior' AS source, * FROM order_products__prior UNION ALL SELECT 'train', * FROM order_products__train
)
SELECT source, order_id, product_id, count(*) AS rows,
       count(DISTINCT (add_to_cart_order, reordered, delivered_at)) AS distinct_rows,
       count(DISTINCT delivered_at) AS deliveries
FROM l GROUP BY source, order_id, product_id HAVING count(*) > 1
"""

LATE_LINE_REPORT = with_ctes(LINES_CTE) + """
SELECT CAST(date_diff('day', CAST(h.d AS DATE), CAST(l.delivered_at AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS lines, count(DISTINCT l.order_id) AS orders
FROM lines l JOIN (SELECT order_id, min(delivered_at) AS d FROM order_headers GROUP BY order_id) h ON l.order_id = h.order_id
GROUP BY 1
"""

EVAL_SET_AUDIT = f"""
SELECT eval_set AS raw_value, count(*) AS orders, {CATEGORY_EXPR.format(c='eval_set')} AS order_category_id
FROM order_headers GROUP BY eval_set
"""

CATALOGUE_GAP_REPORT = f"""
WITH shared AS (
    SELECT lower(rtrim(product_name)) AS k FROM products WHERE product_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1
),
flags AS (
    SELECT product_id, product_name,
           aisle_id IS NULL OR aisle_id NOT IN (SELECT aisle_id FROM aisles WHERE aisle_id IS NOT NULL) AS aisle_missing,
           department_id IS NULL OR department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL) AS department_missing,
           product_name IS NULL OR product_name IN ({_TOKENS}) AS name_missing,
           coalesce(lower(rtrim(product_name)) IN (SELECT k FROM shared), false) AS name_shared
    FROM products
)
SELECT * FROM flags WHERE aisle_missing OR department_missing OR name_missing OR name_shared
"""

GAP_TOKEN_AUDIT = f"""
SELECT days_since_prior_order AS raw_value, count(*) AS occurrences,
       days_since_prior_order IN ({_TOKENS}) AS is_null_token
FROM order_headers
WHERE days_since_prior_order IS NOT NULL AND ({GAP_EXPR}) IS NULL
GROUP BY days_since_prior_order
"""

BASKET_PAIR_LIFT_BY_SEGMENT = with_ctes(LINES_CTE, BASKET_CTE, ORDERS_CTE, USERS_CTE) + f""",
seg AS (
    SELECT o.order_id, {SEGMENT_EXPR.replace('total_lifetime_orders', 'u.total_lifetime_orders')} AS user_segment
    FROM order_headers o JOIN users u ON o.user_id = u.user_id
),
sb AS (SELECT b.order_id, b.product_id, s.user_segment FROM basket b JOIN seg s ON b.order_id = s.order_id),
n_g AS (SELECT user_segment, count(DISTINCT order_id) AS n FROM sb GROUP BY 1),
n_i AS (SELECT user_segment, product_id, count(*) AS n FROM sb GROUP BY 1, 2),
p AS (
    SELECT a.user_segment, a.product_id AS product_id_A, b.product_id AS product_id_B, count(*) AS items_bought_together
    FROM sb a JOIN sb b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2, 3 HAVING count(*) > 10
)
SELECT p.user_segment, p.product_id_A, p.product_id_B, p.items_bought_together,
       p.items_bought_together / g.n AS support,
       p.items_bought_together / a.n AS confidence,
       p.items_bought_together * g.n / (a.n * b.n) AS lift
FROM p JOIN n_g g ON p.user_segment = g.user_segment
JOIN n_i a ON a.user_segment = p.user_segment AND a.product_id = p.product_id_A
JOIN n_i b ON b.user_segment = p.user_segment AND b.product_id = p.product_id_B
"""

SILVER_REFRESH = """
SELECT 'aisles' AS table_name, count(*) AS rows FROM aisles
UNION ALL SELECT 'departments', count(*) FROM departments
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'orders', count(*) FROM order_headers
UNION ALL SELECT 'order_products', (SELECT count(*) FROM order_products__prior) + (SELECT count(*) FROM order_products__train)
"""

GOLD_REFRESH = with_ctes(LINES_CTE) + """
SELECT 'dim_products' AS table_name, count(*) AS rows FROM products
UNION ALL SELECT 'dim_time_slot', count(*) FROM (SELECT DISTINCT order_dow, order_hour_of_day FROM order_headers)
UNION ALL SELECT 'dim_users', count(DISTINCT user_id) FROM order_headers
UNION ALL SELECT 'dim_order_category', 4
UNION ALL SELECT 'fact_orders', count(*) FROM order_headers
UNION ALL SELECT 'fact_order_items', count(*) FROM lines l JOIN order_headers o ON l.order_id = o.order_id
"""

GOLD_REFRESH_V1 = with_ctes(LINES_CTE) + """
SELECT 'dim_products_v1' AS table_name, count(*) AS rows FROM products
UNION ALL SELECT 'dim_time_slot_v1', count(*) FROM (SELECT DISTINCT order_dow, order_hour_of_day FROM order_headers)
UNION ALL SELECT 'dim_users_v1', count(DISTINCT user_id) FROM order_headers
UNION ALL SELECT 'fact_order_items_v1', count(*) FROM lines l JOIN order_headers o ON l.order_id = o.order_id
"""

PRICED_CTE = """priced AS (
    SELECT s.*, c.user_id, c.placed_at, (
        SELECT arg_max(p.price_cents, (p.valid_from, p.price_id)) FROM product_prices p
        WHERE p.product_id = s.product_id AND p.valid_from <= c.placed_at
    ) AS price_cents
    FROM (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM lines WHERE order_id IS NOT NULL) s
    LEFT JOIN checkouts c ON s.order_id = c.order_id
)"""

REVENUE_REFRESH = with_ctes(LINES_CTE, PRICED_CTE) + "SELECT * FROM priced"

REVENUE_BY_CATEGORY_AND_HOUR = with_ctes(LINES_CTE, PRICED_CTE, DIM_PRODUCTS_CTE) + """
SELECT department, aisle, hour, count(*) AS units, CAST(sum(price_cents) AS BIGINT) AS revenue_cents,
       coalesce(sum(reordered), 0) / count(*) AS reorder_rate
FROM (SELECT dp.department, dp.aisle, hour(placed_at) AS hour, price_cents, reordered
      FROM priced JOIN dp ON priced.product_id = dp.product_id WHERE price_cents IS NOT NULL)
GROUP BY ROLLUP (department, aisle, hour)
"""

CUSTOMER_VALUE_SCORES = with_ctes(LINES_CTE, PRICED_CTE) + """, u AS (
    SELECT user_id, CAST((SELECT max(placed_at) FROM checkouts) AS DATE) - CAST(max(placed_at) AS DATE) AS recency_days, count(*) AS orders
    FROM checkouts GROUP BY user_id
), v AS (
    SELECT u.*, CAST(coalesce(r.cents, 0) AS BIGINT) AS revenue_cents
    FROM u LEFT JOIN (SELECT user_id, sum(price_cents) AS cents FROM priced GROUP BY user_id) r ON u.user_id = r.user_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue_cents) - 1) // count(*) OVER () AS revenue_score
FROM v
"""

PURCHASING_TREND = with_ctes(LINES_CTE, PRICED_CTE) + """, c AS (SELECT user_id, CAST(placed_at AS DATE) AS day FROM checkouts),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT day, (SELECT count(*) FROM c WHERE c.day = days.day) AS orders,
       (SELECT CAST(coalesce(sum(price_cents), 0) AS BIGINT) FROM priced WHERE CAST(placed_at AS DATE) = days.day) AS revenue_cents,
       (SELECT count(*) FROM (SELECT min(day) AS first FROM c GROUP BY user_id) f WHERE f.first = days.day) AS new_customers,
       (SELECT count(DISTINCT user_id) FROM c WHERE c.day <= days.day AND c.day > days.day - 28) AS active_customers
FROM days
"""

WEEKLY_COHORT_RETENTION = """
WITH w AS (SELECT DISTINCT user_id, CAST(placed_at AS DATE) - CAST(dayofweek(placed_at) AS INTEGER) AS week FROM checkouts),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
grid AS (SELECT cohort_week, count(*) AS cohort_size, unnest(range(0, (SELECT max(week) FROM w) - cohort_week + 1, 7)) // 7 AS weeks_since FROM f GROUP BY cohort_week)
SELECT cohort_week, weeks_since, cohort_size, active_customers, active_customers / cohort_size AS retention
FROM (SELECT *, (SELECT count(*) FROM w JOIN f ON w.user_id = f.user_id
                 WHERE f.cohort_week = grid.cohort_week AND w.week = grid.cohort_week + CAST(7 * grid.weeks_since AS INTEGER)) AS active_customers FROM grid)
"""

REPLENISHMENT_DUE = with_ctes(LINES_CTE) + """, h AS (
    SELECT c.user_id, l.product_id, count(DISTINCT CAST(placed_at AS DATE)) AS purchase_dates,
           min(CAST(placed_at AS DATE)) AS first, max(CAST(placed_at AS DATE)) AS last_purchase,
           (SELECT CAST(max(placed_at) AS DATE) FROM checkouts) AS today
    FROM lines l JOIN checkouts c ON l.order_id = c.order_id WHERE l.product_id IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, product_id, purchase_dates, last_purchase, (last_purchase - first) / (purchase_dates - 1) AS mean_interval_days,
       today - last_purchase AS days_since_last
FROM h WHERE purchase_dates >= 3 AND (today - last_purchase) * (purchase_dates - 1) >= last_purchase - first
"""

PURCHASES_CTE = """bought AS (
    SELECT o.user_id, o.order_number, l.product_id, l.reordered
    FROM lines l JOIN (SELECT DISTINCT order_id, user_id, order_number FROM order_headers) o ON l.order_id = o.order_id
    WHERE l.product_id IS NOT NULL
)"""

NEXT_ORDER_PRODUCTS = with_ctes(LINES_CTE, PURCHASES_CTE) + """, held AS (SELECT DISTINCT user_id, order_number, product_id FROM bought),
follow AS (SELECT user_id, order_number, lead(order_number) OVER (PARTITION BY user_id ORDER BY order_number) AS next
           FROM (SELECT DISTINCT user_id, order_number FROM held)),
base AS (SELECT h.product_id, f.* FROM held h JOIN follow f ON h.user_id = f.user_id AND h.order_number = f.order_number WHERE f.next IS NOT NULL)
SELECT b.product_id, n.product_id AS next_product_id, count(*) AS transitions,
       count(*) / (SELECT count(*) FROM base x WHERE x.product_id = b.product_id) AS share
FROM base b JOIN held n ON n.user_id = b.user_id AND n.order_number = b.next
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.user_id = b.user_id AND h.order_number = b.order_number AND h.product_id = n.product_id)
GROUP BY 1, 2 HAVING count(*) > 10
"""

REORDER_FLAG_CHECK = with_ctes(LINES_CTE, PURCHASES_CTE) + """
SELECT product_id, count(*) AS units, count(*) FILTER (flag) AS flagged, count(*) FILTER (again) AS true_reorders,
       count(*) FILTER (again AND NOT flag) AS missed, count(*) FILTER (flag AND NOT again) AS false_flags
FROM (SELECT product_id, coalesce(reordered = 1, false) AS flag,
             order_number > min(order_number) OVER (PARTITION BY user_id, product_id) AS again FROM bought)
GROUP BY product_id
"""

CUSTOMER_SEGMENT_HISTORY = """
WITH reached AS (
    SELECT user_id, placed_at, count(*) OVER (PARTITION BY user_id ORDER BY placed_at) AS n FROM checkouts
), named AS (
    SELECT *, CASE WHEN n >= 10 THEN 'High Frequency' WHEN n >= 5 THEN 'Medium Frequency' ELSE 'Low Frequency' END AS user_segment FROM reached
), periods AS (
    SELECT user_id, user_segment, min(placed_at) AS valid_from, count(*) AS orders FROM named GROUP BY 1, 2
)
SELECT user_id, user_segment, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to, orders FROM periods
"""

ORDER_RECONCILIATION = with_ctes(LINES_CTE) + f"""
, h AS (
    SELECT order_id, user_id, order_hour_of_day AS hour, {CATEGORY_EXPR.format(c=clean_expr('eval_set', 50))} = 3 AS test FROM order_headers
), ids AS (
    SELECT order_id FROM h UNION SELECT order_id FROM checkouts UNION SELECT order_id FROM lines
), flags AS (
    SELECT i.order_id, i.order_id NOT IN (SELECT order_id FROM h WHERE order_id IS NOT NULL) AS no_header,
           i.order_id NOT IN (SELECT order_id FROM checkouts) AS no_checkout,
           i.order_id IN (SELECT order_id FROM lines WHERE order_id IS NOT NULL) AS lined,
           i.order_id IN (SELECT order_id FROM h WHERE test AND order_id IS NOT NULL) AS test,
           i.order_id IN (SELECT h.order_id FROM h JOIN checkouts c ON h.order_id = c.order_id WHERE h.user_id <> c.user_id) AS user_differs,
           i.order_id IN (SELECT h.order_id FROM h JOIN checkouts c ON h.order_id = c.order_id WHERE h.hour <> hour(c.placed_at)) AS hour_differs
    FROM ids i WHERE i.order_id IS NOT NULL
)
SELECT order_id, no_header, no_checkout, NOT lined AND NOT test AS no_lines, lined AND test AS lines_on_test, user_differs, hour_differs
FROM flags WHERE no_header OR no_checkout OR (lined = test) OR user_differs OR hour_differs
"""

PRICE_CHANGE_EFFECT = with_ctes(LINES_CTE, PRICED_CTE) + """, span AS (
    SELECT CAST(CAST(min(placed_at) AS DATE) AS TIMESTAMP) AS first, CAST(CAST(max(placed_at) AS DATE) + 1 AS TIMESTAMP) AS until FROM checkouts
), moments AS (
    SELECT DISTINCT product_id, greatest(valid_from, first) AS start FROM product_prices, span WHERE valid_from < until
), held AS (
    SELECT *, (SELECT arg_max(p.price_cents, (p.valid_from, p.price_id)) FROM product_prices p
               WHERE p.product_id = m.product_id AND p.valid_from <= m.start) AS cents FROM moments m
), changed AS (
    SELECT * FROM (SELECT *, lag(cents) OVER (PARTITION BY product_id ORDER BY start) AS old FROM held) WHERE old IS NULL OR old <> cents
), periods AS (
    SELECT *, lead(start, 1, (SELECT until FROM span)) OVER (PARTITION BY product_id ORDER BY start) AS stop FROM changed
), daily AS (
    SELECT *, (SELECT count(*) FROM priced s WHERE s.product_id = p.product_id AND s.placed_at >= p.start AND s.placed_at < p.stop)
              / (epoch_us(stop) - epoch_us(start)) * 86400000000 AS units FROM periods p
)
SELECT product_id, start AS changed_at, old AS old_price_cents, cents AS new_price_cents, old_units AS old_units_per_day, units AS new_units_per_day
FROM (SELECT *, lag(units) OVER (PARTITION BY product_id ORDER BY start) AS old_units FROM daily) WHERE old IS NOT NULL
"""

PRODUCT_SUBSTITUTES = with_ctes(LINES_CTE) + """, b AS (
    SELECT DISTINCT o.user_id, l.order_id, p.aisle_id, l.product_id
    FROM lines l JOIN order_headers o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id WHERE p.aisle_id IS NOT NULL
), pairs AS (
    SELECT x.user_id, x.product_id, y.product_id AS substitute_id, bool_or(x.order_id = y.order_id) AS once
    FROM b x JOIN b y ON x.user_id = y.user_id AND x.aisle_id = y.aisle_id AND x.product_id <> y.product_id GROUP BY 1, 2, 3
), counted AS (
    SELECT product_id, substitute_id, count(*) FILTER (NOT once) AS switchers, count(*) FILTER (once) AS together FROM pairs GROUP BY 1, 2
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY switchers DESC, substitute_id) AS INTEGER) AS rank, substitute_id, switchers, together
FROM counted WHERE switchers > 10 QUALIFY rank <= 5
"""

SHELF_LAYOUT = with_ctes(LINES_CTE, DIM_PRODUCTS_CTE).replace("WITH ", "WITH RECURSIVE ", 1) + """, oa AS (
    SELECT DISTINCT l.order_id, dp.aisle FROM lines l JOIN dp ON l.product_id = dp.product_id WHERE l.order_id IS NOT NULL AND dp.aisle <> 'Unknown'
), n AS (SELECT aisle, count(*) AS orders FROM oa GROUP BY aisle), pair AS (
    SELECT a.aisle AS a, b.aisle AS b, count(*) AS orders FROM oa a JOIN oa b ON a.order_id = b.order_id GROUP BY 1, 2
), walk AS (
    (SELECT 1 AS position, aisle, orders, CAST(NULL AS DOUBLE) AS share, [aisle] AS placed FROM n ORDER BY orders DESC, aisle LIMIT 1)
    UNION ALL
    (SELECT w.position + 1, n.aisle, n.orders, coalesce(p.orders, 0) / n.orders AS next_share, list_append(w.placed, n.aisle)
     FROM walk w JOIN n ON NOT list_contains(w.placed, n.aisle) LEFT JOIN pair p ON p.a = w.aisle AND p.b = n.aisle
     ORDER BY next_share DESC, n.aisle LIMIT 1)
)
SELECT position, aisle, orders, share AS share_with_previous FROM walk
"""

# Reference SQL by query name.
BY_QUERY: dict[str, str] = {
    "price_change_effect": PRICE_CHANGE_EFFECT,
    "product_substitutes": PRODUCT_SUBSTITUTES,
    "shelf_layout": SHELF_LAYOUT,
    "customer_segment_history": CUSTOMER_SEGMENT_HISTORY,
    "order_reconciliation": ORDER_RECONCILIATION,
    "dim_products": DIM_PRODUCTS,
    "dim_products_v1": DIM_PRODUCTS_V1,
    "dim_time_slot": DIM_TIME_SLOT,
    "dim_time_slot_v1": DIM_TIME_SLOT_V1,
    "dim_users": DIM_USERS,
    "dim_users_v1": DIM_USERS_V1,
    "fact_orders": FACT_ORDERS,
    "fact_order_items": FACT_ORDER_ITEMS,
    "fact_order_items_v1": FACT_ORDER_ITEMS_V1,
    "market_basket_pairs": MARKET_BASKET_PAIRS,
    "market_basket_refresh": MARKET_BASKET_PAIRS,
    "basket_pair_lift_by_segment": BASKET_PAIR_LIFT_BY_SEGMENT,
    "silver_refresh": SILVER_REFRESH,
    "gold_refresh": GOLD_REFRESH,
    "gold_refresh_v1": GOLD_REFRESH_V1,
    "companion_lookup": COMPANION_LOOKUP,
    "association_rules": ASSOCIATION_RULES,
    "all_product_companions": ALL_PRODUCT_COMPANIONS,
    "item_deep_dive": ITEM_DEEP_DIVE,
    "aisle_pair_affinity": AISLE_PAIR_AFFINITY,
    "department_basket_mix": DEPARTMENT_BASKET_MIX,
    "product_triples": PRODUCT_TRIPLES,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION,
    "hot_product_cross_sell": HOT_PRODUCT_CROSS_SELL,
    "first_in_cart_products": FIRST_IN_CART_PRODUCTS,
    "reorder_rate_by_product": REORDER_RATE_BY_PRODUCT,
    "reorder_rate_by_aisle": REORDER_RATE_BY_AISLE,
    "reorder_rate_by_department": REORDER_RATE_BY_DEPARTMENT,
    "temporal_demand": TEMPORAL_DEMAND,
    "department_by_daypart": DEPARTMENT_BY_DAYPART,
    "aisle_by_hour": AISLE_BY_HOUR,
    "executive_kpis": EXECUTIVE_KPIS,
    "customer_360": CUSTOMER_360,
    "segment_summary": SEGMENT_SUMMARY,
    "lapsing_customers": LAPSING_CUSTOMERS,
    "best_sellers_by_department": BEST_SELLERS_BY_DEPARTMENT,
    "best_sellers_by_aisle": BEST_SELLERS_BY_AISLE,
    "orders_per_time_slot": ORDERS_PER_TIME_SLOT,
    "reorder_rate_by_order_number": REORDER_RATE_BY_ORDER_NUMBER,
    "days_between_orders_distribution": DAYS_BETWEEN_ORDERS_DISTRIBUTION,
    "user_product_history": USER_PRODUCT_HISTORY,
    "department_share_by_segment": DEPARTMENT_SHARE_BY_SEGMENT,
    "key_violations": KEY_VIOLATIONS,
    "table_profile": TABLE_PROFILE,
    "orphan_line_report": ORPHAN_LINE_REPORT,
    "repeated_line_report": REPEATED_LINE_REPORT,
    "late_line_report": LATE_LINE_REPORT,
    "eval_set_audit": EVAL_SET_AUDIT,
    "catalogue_gap_report": CATALOGUE_GAP_REPORT,
    "gap_token_audit": GAP_TOKEN_AUDIT,
    "revenue_refresh": REVENUE_REFRESH,
    "revenue_by_category_and_hour": REVENUE_BY_CATEGORY_AND_HOUR,
    "customer_value_scores": CUSTOMER_VALUE_SCORES,
    "purchasing_trend": PURCHASING_TREND,
    "weekly_cohort_retention": WEEKLY_COHORT_RETENTION,
    "replenishment_due": REPLENISHMENT_DUE,
    "next_order_products": NEXT_ORDER_PRODUCTS,
    "reorder_flag_check": REORDER_FLAG_CHECK,
}
