"""Explicit schemas for all source tables.

Schemas are never inferred on read: inference costs an extra pass over the data, drops leading
zeros by parsing zip codes as numbers, and lets one bad value change a column's type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT, TIMESTAMP = StringType(), TimestampNTZType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Map column names to data types. The inverse of ``build_schema``, used to derive one schema from another."""
    return {field.name: field.dataType for field in schema}


# The nine datasets that the marketplace exports, with their columns in file order.
SOURCE_SCHEMAS = {
    "shop_orders": build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIMESTAMP,
        order_approved_at=TIMESTAMP,
        order_delivered_carrier_date=TIMESTAMP,
        order_delivered_customer_date=TIMESTAMP,
        order_estimated_delivery_date=TIMESTAMP,
    ),
    "customers": build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "order_items": build_schema(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIMESTAMP,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
    "order_payments": build_schema(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=DOUBLE,
    ),
    "order_reviews": build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=TEXT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIMESTAMP,
        review_answer_timestamp=TIMESTAMP,
    ),
    # The "lenght" misspelling matches the source export.
    "products": build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    "sellers": build_schema(
        seller_id=TEXT,
        seller_zip_code_prefix=TEXT,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    "geolocation": build_schema(
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "category_translation": build_schema(
        product_category_name=TEXT,
        product_category_name_english=TEXT,
    ),
}
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Supplementary feeds: order updates, CSV files packed one per row, effective-dated tax rates
# per state pair, each customer's acquisition channel, and marketing spend per channel.
FEED_SCHEMAS = {
    "order_updates": build_schema(
        update_id=BIGINT,
        exported_at=TIMESTAMP,
        **get_column_types(SOURCE_SCHEMAS["shop_orders"]),
    ),
    "csv_files": build_schema(file_id=BIGINT, dataset=TEXT, csv_text=TEXT),
    "tax_rates": build_schema(
        rate_id=BIGINT,
        seller_state=TEXT,
        customer_state=TEXT,
        valid_from=TIMESTAMP,
        rate_bp=INT,
        seller_state_bp=INT,
    ),
    "customer_channels": build_schema(customer_unique_id=TEXT, channel=TEXT),
    "marketing_spend": build_schema(
        spend_id=BIGINT, spent_on=TIMESTAMP, channel=TEXT, amount=DOUBLE
    ),
}

SCHEMAS = SOURCE_SCHEMAS | FEED_SCHEMAS

# An order's latest update is chosen by export time; ties go to the update received last.
UPDATE_VERSION_COLUMNS = ("exported_at", "update_id")
