"""Declared schemas: the eight raw order files and the eight warehouse tables.

One registry drives reading (declared types), table creation, constraint
checks (keys, references, text lengths) and the reload cascade.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw tables: (column, Spark SQL type). Timestamps arrive as text.
RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "raw_customers": [
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "string"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ],
    "raw_orders": [
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "string"),
        ("order_approved_at", "string"),
        ("order_delivered_carrier_date", "string"),
        ("order_delivered_customer_date", "string"),
        ("order_estimated_delivery_date", "string"),
    ],
    "raw_order_items": [
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "string"),
        ("price", "decimal(18,2)"),
        ("freight_value", "decimal(18,2)"),
    ],
    "raw_order_reviews": [
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "int"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", "string"),
        ("review_answer_timestamp", "string"),
    ],
    "raw_order_payments": [
        ("order_id", "string"),
        ("payment_sequential", "int"),
        ("payment_type", "string"),
        ("payment_installments", "int"),
        ("payment_value", "decimal(18,2)"),
    ],
    "raw_products": [
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_name_length", "int"),
        ("product_description_length", "int"),
        ("product_photos_qty", "int"),
        ("product_weight_g", "decimal(12,2)"),
        ("product_length_cm", "decimal(12,2)"),
        ("product_height_cm", "decimal(12,2)"),
        ("product_width_cm", "decimal(12,2)"),
    ],
    "raw_sellers": [
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "string"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ],
    "raw_geolocation": [
        ("geolocation_zip_code_prefix", "string"),
        ("geolocation_lat", "double"),
        ("geolocation_lng", "double"),
        ("geolocation_city", "string"),
        ("geolocation_state", "string"),
    ],
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Default CSV file name per raw table; exports with other names pass a mapping.
CSV_FILE_NAMES = {name: f"{name}.csv" for name in RAW_SCHEMAS}


@dataclass(frozen=True)
class Table:
    """A warehouse table: typed columns (first one is the generated key), the
    columns that must be unique, references to other tables, text limits."""

    name: str
    columns: list[tuple[str, str]]
    unique: tuple[str, ...] = ()
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def ddl(self) -> str:
        parts = []
        for c, t in self.columns:
            d = self.defaults.get(c)
            parts.append(f"{c} {t}" + (f" DEFAULT {d}" if d else ""))
        return ", ".join(parts)


_ID = 50
_CITY = 100
_STATE = 10

WAREHOUSE: dict[str, Table] = {
    t.name: t
    for t in [
        Table(
            "dim_date",
            [
                ("date_key", "bigint"),
                ("full_date", "date"),
                ("day", "int"),
                ("month", "int"),
                ("year", "int"),
                ("weekday", "string"),
                ("quarter", "int"),
            ],
            lengths={"weekday": 15},
        ),
        Table(
            "dim_customer",
            [
                ("customer_key", "bigint"),
                ("customer_id", "string"),
                ("customer_unique_id", "string"),
                ("customer_city", "string"),
                ("customer_state", "string"),
            ],
            unique=("customer_id",),
            lengths={
                "customer_id": _ID,
                "customer_unique_id": _ID,
                "customer_city": _CITY,
                "customer_state": _STATE,
            },
        ),
        Table(
            "dim_product",
            [
                ("product_key", "bigint"),
                ("product_id", "string"),
                ("product_category_name", "string"),
                ("product_weight_g", "decimal(12,2)"),
                ("product_length_cm", "decimal(12,2)"),
                ("product_height_cm", "decimal(12,2)"),
                ("product_width_cm", "decimal(12,2)"),
            ],
            unique=("product_id",),
            lengths={"product_id": _ID, "product_category_name": _CITY},
        ),
        Table(
            "dim_seller",
            [
                ("seller_key", "bigint"),
                ("seller_id", "string"),
                ("seller_city", "string"),
                ("seller_state", "string"),
            ],
            unique=("seller_id",),
            lengths={"seller_id": _ID, "seller_city": _CITY, "seller_state": _STATE},
        ),
        Table(
            "dim_order",
            [
                ("order_key", "bigint"),
                ("order_id", "string"),
                ("order_status", "string"),
                ("order_purchase_timestamp", "timestamp_ntz"),
                ("order_approved_at", "timestamp_ntz"),
                ("order_delivered_carrier_date", "timestamp_ntz"),
                ("order_delivered_customer_date", "timestamp_ntz"),
                ("order_estimated_delivery_date", "timestamp_ntz"),
            ],
            unique=("order_id",),
            lengths={"order_id": _ID, "order_status": _ID},
        ),
        Table(
            "dim_geolocation",
            [
                ("geolocation_key", "bigint"),
                ("geolocation_zip_code_prefix", "string"),
                ("geolocation_city", "string"),
                ("geolocation_state", "string"),
                ("latitude", "double"),
                ("longitude", "double"),
            ],
            lengths={
                "geolocation_zip_code_prefix": 20,
                "geolocation_city": _CITY,
                "geolocation_state": _STATE,
            },
        ),
        Table(
            "fact_order_items",
            [
                ("order_item_key", "bigint"),
                ("order_id", "string"),
                ("product_id", "string"),
                ("seller_id", "string"),
                ("customer_id", "string"),
                ("date_key", "bigint"),
                ("price", "decimal(18,2)"),
                ("freight_value", "decimal(18,2)"),
                ("payment_value", "decimal(18,2)"),
                ("review_score", "int"),
                ("quantity", "int"),
            ],
            references={
                "order_id": ("dim_order", "order_id"),
                "product_id": ("dim_product", "product_id"),
                "seller_id": ("dim_seller", "seller_id"),
                "customer_id": ("dim_customer", "customer_id"),
                "date_key": ("dim_date", "date_key"),
            },
            lengths={"order_id": _ID, "product_id": _ID, "seller_id": _ID, "customer_id": _ID},
            defaults={"quantity": "1"},
        ),
        Table(
            "fact_order_delivery",
            [
                ("delivery_key", "bigint"),
                ("order_id", "string"),
                ("customer_id", "string"),
                ("date_key", "bigint"),
                ("geolocation_id", "bigint"),
                ("num_items", "int"),
                ("total_order_value", "decimal(18,2)"),
                ("order_estimated_delivery_days", "int"),
                ("order_actual_delivery_days", "int"),
                ("delivery_delay_days", "int"),
            ],
            references={
                "order_id": ("dim_order", "order_id"),
                "customer_id": ("dim_customer", "customer_id"),
                "date_key": ("dim_date", "date_key"),
                "geolocation_id": ("dim_geolocation", "geolocation_key"),
            },
            lengths={"order_id": _ID, "customer_id": _ID},
        ),
    ]
}

DIMENSIONS = ("dim_date", "dim_customer", "dim_product", "dim_seller", "dim_order", "dim_geolocation")
FACTS = ("fact_order_items", "fact_order_delivery")
# The six tables the load's closing check counts (dates and locations are not).
COUNTED_TABLES = (
    "dim_customer",
    "dim_product",
    "dim_seller",
    "dim_order",
    "fact_order_items",
    "fact_order_delivery",
)


def referencing_facts(dimension: str) -> list[str]:
    """Fact tables with a reference to ``dimension``."""
    return [
        t.name
        for t in WAREHOUSE.values()
        if any(target == dimension for target, _ in t.references.values())
    ]
