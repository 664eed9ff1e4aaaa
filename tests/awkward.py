"""Small synthetic source tables with edge-case values, duplicates and hot keys, generated from a fixed seed."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import cache
from random import Random

from duecourse.ml.features import MODEL_FEATURES
from duecourse.sources.feeds import ORDERS, VISITS
from tests.rows import (
    make_archive_rows,
    to_csv_lines,
    make_late_item,
    make_order_item,
    make_visit,
)

# The first falls in a daylight-saving gap; the last seven are unparseable.
DATE_STRINGS = [
    "3/9/2025 2:30",
    "01/03/2024 02:56",
    "12/31/2024 23:59",
    "2/29/2024 0:00",
    "2/29/2025 0:00",
    "9/14/25 7:05",
    "11/7/2025",
    "1/1/2025 24:00",
    "2025-01-01 10:00",
    "3/15/2025 9:30 ",
    None,
]

EDGE_CASE_ORDER_VALUES = {
    "order_id": [None, 1, 1, 1, 2],
    "order_customer_id": [None, 2, 3, 4, 99],
    "customer_id": [None, 2, 3, 4, 5],
    "customer_lname": [None, 'O"Quote', "Two\nLines", "back\\slash", "Comma, Jr"],
    "customer_segment": [None, "Corporate", "consumer", "None"],
    "order_date": DATE_STRINGS,
    "shipping_date": DATE_STRINGS,
    "type": [None, "CASH"],
    "shipping_mode": [None, "First Class", "Same Day", "standard class", "Drone"],
    "delivery_status": [None, "Late delivery", "late delivery", "Shipping canceled"],
    "late_delivery_risk": [None, 1, 1, 1, 1, -1, 2, 9],
    "days_for_shipping_real": [None, -1, 0, 6, 7],
    "days_for_shipment_scheduled": [None, 0, 1, 2],
    "order_item_quantity": [None, 1, 5],
    "sales": [None, -20.25, 0.0, 499.99, 500.0],
    "order_item_discount_rate": [None, 0.0, 0.05, 0.25],
    "order_item_profit_ratio": [None, -2.75, -0.0, 0.0, 0.49],
    "benefit_per_order": [None, -0.01, 0.0, 0.01],
    "market": [None, "LATAM", "Africa", "Europe ", "Moon", ""],
    "order_region": [None, *(f"Region {number}" for number in range(20))],
    "order_country": [None, "Südland"],
    "product_card_id": [None, 2, 3],
    "product_name": [None, " TRAIL LAMP ", "Étui"],
    "product_price": [None, 99.99, 100.0, 500.0],
    "product_category_id": [None, 10],
    "department_name": [None, "Cycling", "Maps, Guides", "Éclairage"],
}

EDGE_CASE_VISIT_VALUES = {
    "ip_address": [
        None,
        "-",
        "2001:db8::1",
        *(f"192.0.2.{number}" for number in range(2, 9)),
    ],
    "date_timestamp": DATE_STRINGS,
    "month": [None, "Jan"],
    "hour": [None, -1, 0, 5, 6, 11, 12, 17, 18, 23, 24],
    "product": [
        None,
        "trail lamp ",
        "ÉTUI",
        *(f"Product {number}" for number in range(25)),
    ],
    "category": [None, "Lamps"],
    "department": [None, "cycling"],
    "url": [None, "/" + "long," * 2000],
}

# Raw CSV values covering null markers and numeric parsing edge cases.
EDGE_CASE_CSV_FIELDS = {
    "order_item_quantity": ["NA", " ", "+3", "3.0", " 3", "three", "2147483648"],
    "sales": ["null", "nan", "1e2", ".5", "5.", "Infinity", "1d", "1,5"],
    "order_city": ["N/A", "None", "\t ", " NA", "#1", '"'],
}


def _randomize_fields(
    rng: Random, row: Mapping, value_pools: Mapping[str, Sequence], prob: float = 0.35
) -> dict:
    return {
        **row,
        **{
            name: rng.choice(pool)
            for name, pool in value_pools.items()
            if rng.random() < prob
        },
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Duplicate a sample of rows, repeat one row until it makes up about a third of the table, and shuffle."""
    all_rows = [
        *rows,
        *rng.sample(rows, len(rows) // 10),
        *[rows[0]] * (len(rows) // 2),
    ]
    return rng.sample(all_rows, len(all_rows))


def _generate_order_records(rng: Random) -> list[dict]:
    dates = {
        item_id: {"order_date": f"{item_id % 4 + 1}/5/2025 8:00"}
        for item_id in range(1, 30)
    }
    old = [
        (make_late_item if item_id % 3 else make_order_item)(item_id, **dates[item_id])
        for item_id in range(1, 25)
    ]
    new = [row for row in old if not row["order_date"].startswith("4/")]
    new = [
        new[0] | {"sales": 1.0},
        new[1] | {"order_status": None},
        *new[2:],
        make_order_item(29, **dates[29]),
    ]
    dirty = [
        _randomize_fields(
            rng, make_order_item(rng.choice([None, *range(40)])), EDGE_CASE_ORDER_VALUES
        )
        for _ in range(80)
    ]
    dirty = [
        *(_randomize_fields(rng, row, EDGE_CASE_CSV_FIELDS) for row in dirty),
        "1,2,3",
        "",
        to_csv_lines(ORDERS, [])[0],
    ]
    drifted_columns = ["gift_wrap", *reversed(ORDERS.schema.names)]
    renamed = [
        *new,
        make_order_item(30, customer_lname="Renamed"),
        make_order_item(31, order_region=None),
        "cut,short",
    ]
    return [
        *make_archive_rows("data", "orders-0.csv", to_csv_lines(ORDERS, dirty[40:])),
        *make_archive_rows(
            "data",
            "orders 1+%.csv",
            to_csv_lines(
                ORDERS, dirty[:40], [n for n in drifted_columns if n != "market"]
            ),
        ),
        *make_archive_rows(
            "data/2026-02-01", "orders-0.csv", to_csv_lines(ORDERS, old)
        ),
        *make_archive_rows(
            "data/2026-02-02",
            "orders-0.csv",
            to_csv_lines(ORDERS, new, drifted_columns),
        ),
        *make_archive_rows(
            "data/2026-02-04", "orders-0.csv", to_csv_lines(ORDERS, renamed)
        ),
        *make_archive_rows(
            "data/2026-02-05", "orders-0.csv", to_csv_lines(ORDERS, dirty)
        ),
    ]


def _generate_visit_records(rng: Random) -> list[dict]:
    dirty = [
        *(
            _randomize_fields(rng, make_visit(), EDGE_CASE_VISIT_VALUES)
            for _ in range(30)
        ),
        make_visit(hour="noon"),
        "a,b",
    ]
    return [
        *make_archive_rows("data", "visits-0.csv", to_csv_lines(VISITS, dirty)),
        *make_archive_rows(
            "data/2026-02-01",
            "visits-0.csv",
            to_csv_lines(VISITS, [make_visit(), make_visit()]),
        ),
        *make_archive_rows(
            "data/2026-02-02",
            "visits-0.csv",
            to_csv_lines(VISITS, [make_visit()], ["agent", *VISITS.schema.names]),
        ),
    ]


def _generate_open_orders(rng: Random) -> Iterator[dict]:
    edge_case_values = {
        name: EDGE_CASE_ORDER_VALUES[name]
        for name in (*MODEL_FEATURES, "sales", "order_date")
    }
    for item_id in range(1000, 1090):
        first_day = date(2026, 2, 2) + timedelta(rng.choice([0, 0, 0, 6, 7, 20]))
        for day_offset in range(rng.randint(1, 3)):
            row = make_order_item(
                item_id,
                order_id=item_id // 2,
                snapshot_date=first_day + timedelta(day_offset),
            )
            yield _randomize_fields(rng, row, edge_case_values)


def _generate_timestamps(rng: Random, max_count: int) -> list[datetime]:
    """Return distinct timestamps in 12-hour steps, so some fall exactly on a day, week or check-time boundary."""
    steps = rng.sample(range(32 * 2), rng.randint(0, max_count))
    return [datetime(2026, 2, 1) + timedelta(hours=12 * step) for step in steps]


def _generate_scores(rng: Random) -> Iterator[dict]:
    for item_id in range(1000, 1090):
        for version in ("v1", "v2", "v3"):
            for scored_at in _generate_timestamps(rng, 12 if version == "v2" else 2):
                score = rng.choice(
                    [
                        None,
                        -0.1,
                        0.0,
                        0.1,
                        0.5,
                        0.58,
                        1.0,
                        1.5,
                        1e-300,
                        round(rng.random(), 3),
                    ]
                )
                yield {
                    "order_item_id": item_id,
                    "model_version": version,
                    "scored_at": scored_at,
                    "score": score,
                }


def _generate_outcomes(rng: Random) -> Iterator[dict]:
    for item_id in range(1005, 1095):
        for reported_at in _generate_timestamps(rng, 4):
            label = rng.choice([None, -1, 0, 0, 1, 1, 2])
            yield {
                "order_item_id": item_id,
                "reported_at": reported_at,
                "late_delivery_risk": label,
            }


def _generate_tree(
    rng: Random, tree_no: int, node_no: int, cover: int, depth: int
) -> Iterator[dict]:
    """Yield random tree nodes. Thresholds equal data values, features can repeat on a path, and one is never used."""
    defaults = {
        "threshold": 0.0,
        "left_values": [],
        "missing_left": False,
        "leaf_value": 0.0,
    }
    node = {"tree_no": tree_no, "node_no": node_no, "cover": cover, **defaults}
    if depth == 0 or cover < 2:
        yield node | {"feature": "leaf", "leaf_value": rng.uniform(-1, 1)}
        return
    feature = rng.choice(
        [name for name in MODEL_FEATURES if name != "customer_segment"]
    )
    values = [make_order_item(0)[feature], *EDGE_CASE_ORDER_VALUES[feature][1:]]
    is_categorical = MODEL_FEATURES[feature] == "string"
    split = (
        {"left_values": rng.sample(values, 2)}
        if is_categorical
        else {"threshold": float(rng.choice(values))}
    )
    yield node | split | {"feature": feature, "missing_left": rng.random() < 0.5}
    left_cover = rng.randint(1, cover - 1)
    yield from _generate_tree(
        rng, tree_no, 2 * node_no, left_cover, rng.randint(0, depth - 1)
    )
    yield from _generate_tree(
        rng, tree_no, 2 * node_no + 1, cover - left_cover, depth - 1
    )


@cache
def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    orders = [
        _randomize_fields(
            rng, make_order_item(n, order_id=n // 3), EDGE_CASE_ORDER_VALUES
        )
        for n in range(240)
    ]
    tree_depths = enumerate([3, 0, 6, 1, 5, 6], start=1)
    return {
        "raw_supply_chain": _with_duplicates(
            rng, [*orders, make_order_item(240), make_late_item(241)]
        ),
        "raw_web_traffic": _with_duplicates(
            rng,
            [
                _randomize_fields(rng, make_visit(), EDGE_CASE_VISIT_VALUES)
                for _ in range(300)
            ],
        ),
        "order_csv_records": _generate_order_records(rng),
        "visit_csv_records": _generate_visit_records(rng),
        "open_orders": _with_duplicates(rng, list(_generate_open_orders(rng))),
        "risk_scores": _with_duplicates(rng, list(_generate_scores(rng))),
        "delivery_outcomes": _with_duplicates(rng, list(_generate_outcomes(rng))),
        "model_nodes": [
            node
            for tree_no, depth in tree_depths
            for node in _generate_tree(rng, tree_no, 1, 100_000, depth)
        ],
    }
