"""Explicit schemas for the source system's exports and feeds. Schemas are never inferred.

``line_no`` is a record's position in its export. Wherever a rule refers to the *first* of several
rows, it means the lowest ``line_no``, which makes results independent of partitioning.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(10, 2)

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_VALUE_COLUMNS = ("customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS)

# "lenght" is the source system's spelling.
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class ExportSpec:
    """Specification of an exported table, with timestamps and coordinates as unparsed strings.

    The table references each of its ``parents`` by a foreign key named after that table's primary
    key.
    """

    schema: StructType
    primary_key: tuple[str, ...] = ()
    parents: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    coordinates: tuple[str, ...] = ()


# Listed in load order: each table comes after the tables it references.
EXPORTS = {
    "customers": ExportSpec(
        _build_schema(
            line_no=LONG,
            customer_id=TEXT,
            customer_unique_id=TEXT,
            customer_zip_code_prefix=TEXT,
            customer_city=TEXT,
            customer_state=TEXT,
        ),
        primary_key=("customer_id",),
    ),
    "products": ExportSpec(
        _build_schema(
            line_no=LONG,
            product_id=TEXT,
            product_category_name=TEXT,
            **dict.fromkeys(PRODUCT_MEASURES, INT),
        ),
        primary_key=("product_id",),
    ),
    "sellers": ExportSpec(
        _build_schema(
            line_no=LONG,
            seller_id=TEXT,
            seller_zip_code_prefix=TEXT,
            seller_city=TEXT,
            seller_state=TEXT,
        ),
        primary_key=("seller_id",),
    ),
    "orders": ExportSpec(
        _build_schema(
            line_no=LONG, order_id=TEXT, **dict.fromkeys(ORDER_VALUE_COLUMNS, TEXT)
        ),
        primary_key=("order_id",),
        parents=("customers",),
        times=ORDER_TIMESTAMP_COLUMNS,
    ),
    "order_items": ExportSpec(
        _build_schema(
            line_no=LONG,
            order_id=TEXT,
            order_item_id=INT,
            product_id=TEXT,
            seller_id=TEXT,
            shipping_limit_date=TEXT,
            price=AMOUNT,
            freight_value=AMOUNT,
        ),
        primary_key=("order_id", "order_item_id"),
        parents=("orders", "products", "sellers"),
        times=("shipping_limit_date",),
    ),
    "order_payments": ExportSpec(
        _build_schema(
            line_no=LONG,
            order_id=TEXT,
            payment_sequential=INT,
            payment_type=TEXT,
            payment_installments=INT,
            payment_value=AMOUNT,
        ),
        primary_key=("order_id", "payment_sequential"),
        parents=("orders",),
    ),
    "order_reviews": ExportSpec(
        _build_schema(
            line_no=LONG,
            review_id=TEXT,
            order_id=TEXT,
            review_score=INT,
            review_comment_title=TEXT,
            review_comment_message=TEXT,
            review_creation_date=TEXT,
            review_answer_timestamp=TEXT,
        ),
        primary_key=("review_id",),
        parents=("orders",),
        times=("review_creation_date", "review_answer_timestamp"),
    ),
    "geolocation": ExportSpec(
        _build_schema(
            geolocation_zip_code_prefix=TEXT,
            geolocation_lat=TEXT,
            geolocation_lng=TEXT,
            geolocation_city=TEXT,
            geolocation_state=TEXT,
        ),
        coordinates=("geolocation_lat", "geolocation_lng"),
    ),
    "category_translation": ExportSpec(
        _build_schema(product_category_name=TEXT, product_category_name_english=TEXT),
        primary_key=("product_category_name",),
    ),
}

# Tables that are not part of the nightly export: two change feeds and the ETL run log.
FEEDS = {
    "order_updates": _build_schema(
        update_id=LONG,
        order_id=TEXT,
        **dict.fromkeys(ORDER_VALUE_COLUMNS, TEXT),
        changed_at=TIME,
        received_at=TIME,
    ),
    "dimension_changes": _build_schema(
        change_id=LONG,
        entity=TEXT,
        entity_id=TEXT,
        zip_code_prefix=TEXT,
        city=TEXT,
        state=TEXT,
        product_category_name=TEXT,
        product_weight_g=INT,
        changed_at=TIME,
        received_at=TIME,
    ),
    "etl_control": _build_schema(
        etl_id=LONG,
        etl_name=TEXT,
        start_time=TIME,
        end_time=TIME,
        status=TEXT,
        records_processed=LONG,
        error_message=TEXT,
    ),
}

MEMBER_KINDS = ("customer", "product", "seller")

# Key columns of the stored tables that receive upserts.
TABLE_KEYS = {
    "orders": ("order_id",),
    "order_messages": ("order_id",),
    "landed_orders": ("order_id",),
    "order_states": ("order_id",),
    "order_sales": ("order_id",),
    "fct_orders": ("order_id",),
    "fct_order_items": ("order_id", "order_item_id"),
    "fct_order_items_history": ("order_id", "order_item_id"),
    "fct_sales_monthly": ("product_key", "year", "month"),
    "fct_customer_summary": ("customer_key",),
    "dim_date": ("date_key",),
    "dim_calendar": ("date_key",),
    **{f"dim_{entity}s": (f"{entity}_key",) for entity in MEMBER_KINDS},
    **{f"dim_{entity}s_history": (f"{entity}_key",) for entity in MEMBER_KINDS},
    **{f"{entity}_messages": ("change_id",) for entity in MEMBER_KINDS},
}

# An order's latest message sorts first; its exported row has a null changed_at and sorts last.
NEWEST_FIRST = "changed_at DESC NULLS LAST, update_id DESC"

# Deduplication order per table: of the rows written for a key, the first in this order is kept.
PRECEDENCE = {
    "landed_orders": "line_no",
    "order_states": NEWEST_FIRST,
    "order_messages": NEWEST_FIRST,
}

# Tables that track the jobs' processing state.
CONTROL_TABLES = {
    "carried_until",
    "etl_control",
    "stale_summaries",
    *(f"{entity}_messages" for entity in ("order", *MEMBER_KINDS)),
}


def get_declared_schema(table: str) -> StructType:
    return EXPORTS[table].schema if table in EXPORTS else FEEDS[table]
