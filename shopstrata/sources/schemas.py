"""Explicit schemas, length limits, keys and error budgets for every input. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)


@dataclass(frozen=True)
class TableSpec:
    """Input table definition: columns in file order, key columns and the maximum rejected rows per load.

    ``VarcharType`` declares a length limit. The column is read as a string and the limit is
    enforced by a validation rule, so values that exceed it are reported instead of truncated.
    """

    name: str
    columns: dict[str, DataType]
    key: tuple[str, ...] = ()
    max_rejects: int = 10

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def limits(self) -> dict[str, int]:
        return {
            name: dtype.length
            for name, dtype in self.columns.items()
            if isinstance(dtype, VarcharType)
        }

    @property
    def schema(self) -> StructType:
        column_types = {**self.columns, **dict.fromkeys(self.limits, StringType())}
        return StructType(
            [StructField(name, dtype) for name, dtype in column_types.items()]
        )


_ID = VarcharType(50)
_ZIP_PREFIX = VarcharType(10)
_CITY = VarcharType(100)
_STATE = VarcharType(5)
_CATEGORY = VarcharType(100)
_TEXT = StringType()
_INT = IntegerType()
_TIMESTAMP = TimestampNTZType()
_AMOUNT = DecimalType(10, 2)
_DEGREES = DecimalType(15, 10)

# Column names, types and length limits of the marketplace exports.
CUSTOMERS = TableSpec(
    "customers",
    {
        "customer_id": _ID,
        "customer_unique_id": _ID,
        "customer_zip_code_prefix": _ZIP_PREFIX,
        "customer_city": _CITY,
        "customer_state": _STATE,
    },
    key=("customer_id",),
)

ORDERS = TableSpec(
    "orders",
    {
        "order_id": _ID,
        "customer_id": _ID,
        "order_status": VarcharType(30),
        "order_purchase_timestamp": _TIMESTAMP,
        "order_approved_at": _TIMESTAMP,
        "order_delivered_carrier_date": _TIMESTAMP,
        "order_delivered_customer_date": _TIMESTAMP,
        "order_estimated_delivery_date": _TIMESTAMP,
    },
    key=("order_id",),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    {
        "order_id": _ID,
        "order_item_id": _INT,
        "product_id": _ID,
        "seller_id": _ID,
        "shipping_limit_date": _TIMESTAMP,
        "price": _AMOUNT,
        "freight_value": _AMOUNT,
    },
    key=("order_id", "order_item_id"),
)

PAYMENTS = TableSpec(
    "payments",
    {
        "order_id": _ID,
        "payment_sequential": _INT,
        "payment_type": VarcharType(30),
        "payment_installments": _INT,
        "payment_value": _AMOUNT,
    },
    key=("order_id", "payment_sequential"),
)

# The "lenght" misspelling matches the source export.
PRODUCTS = TableSpec(
    "products",
    {
        "product_id": _ID,
        "product_category_name": _CATEGORY,
        "product_name_lenght": _INT,
        "product_description_lenght": _INT,
        "product_photos_qty": _INT,
        "product_weight_g": _INT,
        "product_length_cm": _INT,
        "product_height_cm": _INT,
        "product_width_cm": _INT,
    },
    key=("product_id",),
)

SELLERS = TableSpec(
    "sellers",
    {
        "seller_id": _ID,
        "seller_zip_code_prefix": _ZIP_PREFIX,
        "seller_city": _CITY,
        "seller_state": _STATE,
    },
    key=("seller_id",),
)

GEOLOCATION = TableSpec(
    "geolocation",
    {
        "geolocation_zip_code_prefix": _ZIP_PREFIX,
        "geolocation_lat": _DEGREES,
        "geolocation_lng": _DEGREES,
        "geolocation_city": _CITY,
        "geolocation_state": _STATE,
    },
)

CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    {"product_category_name": _CATEGORY, "product_category_name_english": _CATEGORY},
    key=("product_category_name",),
)

REVIEWS = TableSpec(
    "reviews",
    {
        "review_id": _TEXT,
        "order_id": _TEXT,
        "review_score": _TEXT,
        "review_comment_title": _TEXT,
        "review_comment_message": _TEXT,
        "review_creation_date": _TEXT,
        "review_answer_timestamp": _TEXT,
    },
    key=("review_id",),
)

CLEAN_REVIEWS = TableSpec(
    "reviews_limpo",
    {
        "review_id": VarcharType(100),
        "order_id": VarcharType(100),
        "review_score": _INT,
        "review_creation_date": _TIMESTAMP,
        "review_answer_timestamp": _TIMESTAMP,
    },
    max_rejects=1000,
)

STATE_REGIONS = TableSpec(
    "state_regions", {"state_code": _TEXT, "macro_region": _TEXT}, key=("state_code",)
)

ORDER_UPDATES = TableSpec(
    "order_updates",
    {
        "update_id": LongType(),
        "updated_at": _TIMESTAMP,
        "received_at": _TIMESTAMP,
        "is_deleted": BooleanType(),
        **ORDERS.columns,
    },
    key=("update_id",),
)

CSV_LINES = TableSpec(
    "csv_lines",
    {"dataset": _TEXT, "file_name": _TEXT, "line_no": _INT, "line": _TEXT},
    key=("dataset", "file_name", "line_no"),
)

# Exports with one record per line, whose columns are resolved by position.
LINE_EXPORTS = (
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
)
EXPORTS = (*LINE_EXPORTS, REVIEWS)
