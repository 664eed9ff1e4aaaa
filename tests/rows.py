"""Factories for valid source rows, plus CSV helpers. All names, addresses and secrets are fictitious."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

from duecourse.sources.feeds import ORDERS, VISITS, Feed

SECRET = "made-up-secret"


def make_order_item(item_id: int | None, **overrides: object) -> dict:
    """Build a raw order row whose default values pass all data quality checks."""
    return {
        "order_item_id": item_id,
        "order_id": item_id,
        "order_customer_id": 1,
        "order_date": "3/15/2025 9:30",
        "shipping_date": "3/19/2025 9:30",
        "type": "DEBIT",
        "order_status": "COMPLETE",
        "shipping_mode": "Standard Class",
        "delivery_status": "Shipping on time",
        "late_delivery_risk": 0,
        "days_for_shipping_real": 4,
        "days_for_shipment_scheduled": 4,
        "order_item_quantity": 2,
        "order_item_product_price": 50.0,
        "sales": 100.0,
        "order_item_discount_rate": 0.1,
        "order_item_discount": 10.0,
        "order_item_total": 90.0,
        "sales_per_customer": 90.0,
        "order_item_profit_ratio": 0.2,
        "benefit_per_order": 18.0,
        "order_profit_per_order": 18.0,
        "market": "Europe",
        "order_region": "North",
        "order_country": "Norland",
        "order_state": "Fjørd",
        "order_city": "Ålby",
        "customer_id": 1,
        "customer_fname": "Renée",
        "customer_lname": "Example",
        "customer_segment": "Consumer",
        "customer_city": "Sampleton",
        "customer_state": "ST",
        "customer_country": "Testland",
        "customer_zipcode": 12345.0,
        "latitude": 1.5,
        "longitude": -2.5,
        "product_card_id": 1,
        "order_item_cardprod_id": 1,
        "product_name": "Trail Lamp",
        "product_price": 50.0,
        "product_status": 0,
        "product_category_id": 7,
        "category_id": 7,
        "category_name": "Lamps",
        "department_id": 3,
        "department_name": "Trail Gear",
    } | overrides


def make_late_item(item_id: int, **overrides: object) -> dict:
    late_fields = {
        "late_delivery_risk": 1,
        "delivery_status": "Late delivery",
        "days_for_shipping_real": 6,
    }
    return make_order_item(item_id, **late_fields | overrides)


def make_visit(**overrides: object) -> dict:
    """Build a raw page view row whose default values pass all data quality checks."""
    return {
        "ip_address": "192.0.2.1",
        "date_timestamp": "3/15/2025 9:30",
        "month": "Mar",
        "hour": 9,
        "product": "Trail Lamp",
        "category": "lamps",
        "department": "trail gear",
        "url": "/lamps/trail-lamp",
    } | overrides


def to_csv_line(values: Iterable[object]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def to_csv_lines(
    feed: Feed, rows: Iterable[Mapping | str], columns: Sequence[str] | None = None
) -> list[str]:
    """Return a CSV header with upstream column names, then one record per row. String rows pass through unchanged."""
    columns = columns or [*feed.schema.names, *feed.sensitive]
    header_aliases = {
        "order_date": "order date (DateOrders)",
        "days_for_shipping_real": "Days for shipping (real)",
        "date_timestamp": "Date",
        "ip_address": "ip",
    }
    header = to_csv_line(
        header_aliases.get(name, name.replace("_", " ").title()) for name in columns
    )
    records = (
        (
            row
            if isinstance(row, str)
            else to_csv_line(row.get(name, SECRET) for name in columns)
        )
        for row in rows
    )
    return [header, *records]


def make_archive_rows(folder: str, file_name: str, lines: Sequence[str]) -> list[dict]:
    """Build the archive table rows for one CSV file."""
    header, *records = lines
    metadata = {"folder": folder, "file_name": file_name, "header_line": header}
    return [
        metadata | {"line_no": n, "record_bytes": text.encode("latin-1")}
        for n, text in enumerate(records, start=1)
    ]


def write_csv(path: Path, lines: Sequence[str], line_end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode("latin-1"))


def write_drop(
    folder: Path,
    orders: Iterable[Mapping | str],
    visits: Iterable[Mapping | str] | None = None,
) -> None:
    write_csv(folder / "orders.csv", to_csv_lines(ORDERS, orders))
    write_csv(
        folder / "visits.csv",
        to_csv_lines(VISITS, [make_visit()] if visits is None else visits),
    )
