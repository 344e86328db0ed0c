"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from larder.plans import analysis, refresh, star
from larder.plans.reference_sql import BY_QUERY
from tests.compare import diff, duckdb_over

JOBS = {
    name: getattr(star, name, None) or getattr(analysis, name, None) or getattr(refresh, name) for name in BY_QUERY
}

# Jobs that must refuse the odd-row copy: it repeats order ids and has NULL
# weekdays and hours, which break the keys these tables or their inputs need.
FAILS_ON_ODD = {
    "dim_time_slot",
    "dim_time_slot_v1",
    "fact_orders",
    "fact_order_items",
    "item_deep_dive",
    "first_in_cart_products",
    "reorder_rate_by_product",
    "reorder_rate_by_aisle",
    "reorder_rate_by_department",
    "temporal_demand",
    "department_by_daypart",
    "aisle_by_hour",
    "executive_kpis",
    "customer_360",
    "segment_summary",
    "best_sellers_by_department",
    "best_sellers_by_aisle",
    "orders_per_time_slot",
    "reorder_rate_by_order_number",
    "user_product_history",
    "department_share_by_segment",
    "gold_refresh",
    "gold_refresh_v1",
    "basket_pair_lift_by_segment",
}


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    expected = duckdb_over(folder).execute(BY_QUERY[name]).df()
    got = JOBS[name](spark, folder).toPandas()
    assert diff(got, expected) is None, diff(got, expected)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_odd_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row copy of the tables")
    if name in FAILS_ON_ODD:
        with pytest.raises(Exception, match="NULL or repeated"):
            JOBS[name](spark, folder).toPandas()
        return
    expected = duckdb_over(folder).execute(BY_QUERY[name]).df()
    got = JOBS[name](spark, folder).toPandas()
    assert diff(got, expected) is None, diff(got, expected)
