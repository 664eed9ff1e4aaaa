"""Test dashboard and monitoring queries against hand-computed results for a small dataset."""

from datetime import date, datetime

import pytest

from duecourse.dashboard import queries as dashboard
from duecourse.monitoring import queries as monitoring
from tests.rows import make_late_item, make_order_item, make_visit
from tests.support import assert_rows_equal, write_sources

MONDAY = date(2026, 2, 2)
TUESDAY = date(2026, 2, 3)


def make_revenue_fields(sales, profit):
    return {
        "sales": sales,
        "benefit_per_order": profit,
        "order_profit_per_order": profit,
    }


def score(item_id, day, hour, value, version="v2"):
    return {
        "order_item_id": item_id,
        "model_version": version,
        "scored_at": datetime(2026, 2, day, hour),
        "score": value,
    }


MAPS_OVERRIDES = {
    "department_name": "Maps",
    "order_item_discount_rate": 0.3,
    "order_item_profit_ratio": -0.1,
}
SOUTH_OVERRIDES = {
    "market": "LATAM",
    "order_region": "South",
    "order_country": "Surland",
}
EXPRESS_OVERRIDES = {
    "shipping_mode": "First Class",
    "customer_segment": "Corporate",
    "type": "CASH",
}

# Order 1 spans two departments, so the reports count it twice. Filtered panels exclude item 6, whose market is null.
TABLES = {
    "raw_supply_chain": [
        make_late_item(1, order_id=1),
        make_late_item(
            2, order_id=1, **MAPS_OVERRIDES, **make_revenue_fields(50.0, -5.0)
        ),
        make_order_item(3, order_id=2),
        make_order_item(4, order_id=2),
        make_late_item(
            5,
            order_id=3,
            order_date="4/1/2025 0:00",
            **SOUTH_OVERRIDES,
            **EXPRESS_OVERRIDES,
            **make_revenue_fields(400.0, 40.0)
        ),
        make_order_item(6, order_id=4, sales=None, **dict.fromkeys(SOUTH_OVERRIDES)),
    ],
    "raw_web_traffic": [
        make_visit(date_timestamp="2/28/2026 12:00"),
        make_visit(product="Map"),
        make_visit(ip_address="192.0.2.2", date_timestamp="3/1/2026 12:01"),
        make_visit(hour=23, date_timestamp="2/30/2026 0:00"),
        make_visit(hour=None),
    ],
    "open_orders": [
        *[make_order_item(11, order_id=7, snapshot_date=MONDAY)] * 2,
        make_order_item(12, order_id=7, snapshot_date=MONDAY, sales=None),
        make_order_item(13, order_id=8, snapshot_date=MONDAY, sales=200.0),
        make_order_item(14, order_id=9, snapshot_date=MONDAY),
        make_order_item(11, order_id=7, snapshot_date=TUESDAY),
        make_order_item(14, order_id=9, snapshot_date=TUESDAY),
    ],
    "risk_scores": [
        score(11, 2, 6, 0.1),
        score(11, 2, 18, 0.5),
        score(12, 1, 6, 0.9),
        score(13, 2, 6, 0.25),
        score(13, 2, 7, 1.0, "v3"),
        score(14, 3, 6, 0.75),
    ],
}

# Order, item and late item counts, followed by late items per 100 orders and per 100 items.
TWO_OF_FOUR = (3, 4, 2, 200 / 3, 50.0)
ONE_OF_ONE = (1, 1, 1, 100.0, 100.0)

EXPECTED_BY_GEOGRAPHY = {
    ("Europe", "North", "Norland"): (2, 4, 2, 50.0, 350.0, 1.0),
    ("LATAM", "South", "Surland"): (1, 1, 1, 100.0, 400.0, 2.0),
    (None, None, None): (1, 1, 0, 0.0, None, 0.0),
}

EXPECTED = {
    dashboard.global_kpis: [(5, 6, 3, 60.0, 50.0, 4, 750.0, 5)],
    dashboard.late_by_market: [("Europe", *TWO_OF_FOUR), ("LATAM", *ONE_OF_ONE)],
    dashboard.volume_by_mode: [
        ("Standard Class", *TWO_OF_FOUR, 75.0),
        ("First Class", *ONE_OF_ONE, 25.0),
    ],
    dashboard.monthly_trend: [
        (datetime(2025, 3, 1), *TWO_OF_FOUR, 350.0),
        (datetime(2025, 4, 1), *ONE_OF_ONE, 400.0),
    ],
    dashboard.top_risky_regions: [
        ("South", 1, *ONE_OF_ONE, 40.0),
        ("North", 2, *TWO_OF_FOUR, 49.0),
    ],
    dashboard.sales_profit_by_market: [
        ("LATAM", 1, 400.0, 40.0),
        ("Europe", 2, 350.0, 49.0),
    ],
    dashboard.sales_by_department: [("Trail Gear", 1, 700.0, 3), ("Maps", 2, 50.0, 1)],
    dashboard.payment_performance: [
        ("DEBIT", 350.0, 3, 49.0),
        ("CASH", 400.0, 1, 40.0),
    ],
    dashboard.discount_impact: [
        ("Europe", 0.2, 0.05, 0.15, 0.125, 350.0),
        ("LATAM", 0.1, 0.2, 0.1, 0.2, 400.0),
    ],
    dashboard.risk_heatmap: [
        ("Standard Class", 0.0, 200 / 3, 0.0, 0.0, 0.0),
        ("First Class", 0.0, 0.0, 100.0, 0.0, 0.0),
    ],
    dashboard.risk_by_segment: [
        ("Consumer", *TWO_OF_FOUR, 13.0),
        ("Corporate", *ONE_OF_ONE, 40.0),
    ],
    dashboard.benefit_at_risk_by_department: [
        ("Trail Gear", 1, *TWO_OF_FOUR, 58.0),
        ("Maps", 2, *ONE_OF_ONE, -5.0),
    ],
    dashboard.visits_by_hour: [(9, 3, 3, 2), (23, 1, 1, 1)],
    dashboard.visits_by_time_of_day: [("Morning", 3, 75.0), ("Evening", 1, 25.0)],
    dashboard.top_products_traffic: [("Trail Lamp", 1, 4, 4, 2), ("Map", 2, 1, 1, 1)],
    dashboard.delivery_rollup: [
        (0, None, None, None, 4, 6, 3, 50.0, 750.0, 1.0),
        *(
            (n, *geo_key[:n], *[None] * (3 - n), *totals)
            for geo_key, totals in EXPECTED_BY_GEOGRAPHY.items()
            for n in (1, 2, 3)
        ),
    ],
    # On Monday orders 7 and 8 tie at 50, and order 9 has no score yet.
    monitoring.intervention_queue: [
        (MONDAY, "Europe", 7, 1, 2, 0.9, 50.0),
        (MONDAY, "Europe", 8, 2, 1, 0.25, 50.0),
        (TUESDAY, "Europe", 9, 1, 1, 0.75, 75.0),
        (TUESDAY, "Europe", 7, 2, 1, 0.5, 50.0),
    ],
    monitoring.source_freshness: [
        ("raw_supply_chain", 6, 0, 0, datetime(2025, 4, 1), 334 * 24 + 12.0, True),
        ("raw_web_traffic", 5, 1, 1, datetime(2026, 2, 28, 12), 24.0, False),
        ("open_orders", 7, 0, 0, datetime(2026, 2, 3), 26 * 24 + 12.0, True),
        ("risk_scores", 6, 0, 0, datetime(2026, 2, 3, 6), 26 * 24 + 6.0, True),
        ("delivery_outcomes", 0, 0, 0, None, None, True),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("tiny"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_results(spark, tiny_dir, query):
    assert_rows_equal(query(spark, tiny_dir), EXPECTED[query])
