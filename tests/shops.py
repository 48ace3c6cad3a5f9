"""Helpers for building small source datasets. All IDs, locations and texts are synthetic."""

import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feira.sources.schemas import (
    EXPORTS,
    FEEDS,
    ORDER_TIMESTAMP_COLUMNS,
    get_declared_schema,
)
from feira.sources.tables import get_source_file_name


def deliver(folder: Path, parts: int = 1, **tables: list[dict]) -> str:
    """Append rows to the twelve source tables in ``folder``, as ``parts`` Parquet files per table.

    A missing ``line_no`` defaults to the row's 1-based position. Other missing values are null.
    """
    for table in (*EXPORTS, *FEEDS):
        path = folder / get_source_file_name(table)
        if path.exists() and table not in tables:
            continue
        path.mkdir(parents=True, exist_ok=True)
        rows = [
            {"line_no": line_no} | row
            for line_no, row in enumerate(tables.get(table, []), 1)
        ]
        schema = to_arrow_schema(get_declared_schema(table))
        for part in range(parts):
            arrow_table = pa.Table.from_pylist(rows[part::parts], schema)
            # Write, then rename atomically, so a running stream never reads a partial file.
            pq.write_table(arrow_table, path / "_landing")
            (path / "_landing").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def parse_amount(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def customer(
    customer_id="c1", person=None, zip_prefix="01310", city="santos", state="SP", **more
):
    return {
        "customer_id": customer_id,
        "customer_unique_id": person or f"person-{customer_id}",
        "customer_zip_code_prefix": zip_prefix,
        "customer_city": city,
        "customer_state": state,
        **more,
    }


def make_seller(seller_id="s1", zip_prefix="20040", city="niterói", state="RJ", **more):
    address = {
        "seller_zip_code_prefix": zip_prefix,
        "seller_city": city,
        "seller_state": state,
    }
    return {"seller_id": seller_id, **address, **more}


def make_product(
    product_id="p1", category="livros", weight=300, size_cm=(10, 10, 10), **more
):
    return {
        "product_id": product_id,
        "product_category_name": category,
        "product_weight_g": weight,
        **dict(
            zip(("product_length_cm", "product_height_cm", "product_width_cm"), size_cm)
        ),
        **more,
    }


def make_translation(category="livros", english_name="books"):
    return {
        "product_category_name": category,
        "product_category_name_english": english_name,
    }


def make_order(
    order_id="o1",
    customer_id="c1",
    status="delivered",
    bought="2017-03-01 10:00:00",
    approved=None,
    shipped=None,
    delivered=None,
    estimate=None,
    **more,
):
    timestamps = dict(
        zip(ORDER_TIMESTAMP_COLUMNS, (bought, approved, shipped, delivered, estimate))
    )
    return (
        {"order_id": order_id, "customer_id": customer_id, "order_status": status}
        | timestamps
        | more
    )


def make_order_item(
    order_id="o1",
    position=1,
    product_id="p1",
    seller_id="s1",
    price="10",
    freight="2",
    **more,
):
    return {
        "order_id": order_id,
        "order_item_id": position,
        "product_id": product_id,
        "seller_id": seller_id,
        "price": parse_amount(price),
        "freight_value": parse_amount(freight),
        **more,
    }


def make_payment(
    order_id="o1", value="12", kind="boleto", instalments=1, position=1, **more
):
    return {
        "order_id": order_id,
        "payment_sequential": position,
        "payment_type": kind,
        "payment_installments": instalments,
        "payment_value": parse_amount(value),
        **more,
    }


def make_review(review_id="r1", order_id="o1", score=5, **more):
    return {"review_id": review_id, "order_id": order_id, "review_score": score, **more}


def make_geolocation(
    zip_prefix="01310", lat="-23.5", lng="-46.6", city="santos", state="SP"
):
    return dict(
        zip(EXPORTS["geolocation"].schema.names, (zip_prefix, lat, lng, city, state))
    )


def update(update_id, changed, received=None, **state):
    """Build an order update message, passing ``state`` through to :func:`make_order`."""
    timestamps = {
        "changed_at": parse_timestamp(changed),
        "received_at": parse_timestamp(received or changed),
    }
    return {"update_id": update_id, **make_order(**state), **timestamps}


def make_dimension_change(
    change_id, changed, entity="customer", entity_id="c1", received=None, **attributes
):
    """Build a message for the dimension change feed."""
    timestamps = {
        "changed_at": parse_timestamp(changed),
        "received_at": parse_timestamp(received or changed),
    }
    return {
        "change_id": change_id,
        "entity": entity,
        "entity_id": entity_id,
        **attributes,
        **timestamps,
    }


def make_etl_log_entry(etl_id, started, status="SUCCESS", name="daily_load", **more):
    start_time = started and parse_timestamp(started)
    return {
        "etl_id": etl_id,
        "etl_name": name,
        "start_time": start_time,
        "status": status,
        **more,
    }
