"""The warehouse's literal sample rows: ten dates, eight customers, products
and sellers, seven orders and locations, and seven rows in each fact. Useful
to try the reports without loading raw files. Keys are generated 1..N in the
listed order; omitted columns take their default (quantity 1) or NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import WAREHOUSE
from orderlens.sources.warehouse import StoredWarehouse


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def _t(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


def _m(v) -> Decimal | None:
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


# Sample rows per table, as (columns, rows); the key column is generated.
SAMPLE_ROWS: dict[str, tuple[list[str], list[tuple]]] = {
    "dim_date": (
        ["full_date", "day", "month", "year", "weekday", "quarter"],
        [
            (_d("2016-11-05"), 5, 11, 2016, "Saturday", 4),
            (_d("2016-12-22"), 22, 12, 2016, "Thursday", 4),
            (_d("2017-03-15"), 15, 3, 2017, "Wednesday", 1),
            (_d("2017-07-10"), 10, 7, 2017, "Monday", 3),
            (_d("2017-11-25"), 25, 11, 2017, "Saturday", 4),
            (_d("2018-01-12"), 12, 1, 2018, "Friday", 1),
            (_d("2018-04-09"), 9, 4, 2018, "Monday", 2),
            (_d("2018-09-30"), 30, 9, 2018, "Sunday", 3),
            (_d("2018-12-15"), 15, 12, 2018, "Saturday", 4),
            (_d("2017-05-22"), 22, 5, 2017, "Monday", 2),
        ],
    ),
    "dim_customer": (
        ["customer_id", "customer_unique_id", "customer_city", "customer_state"],
        [
            ("c_2016_1", "u2016_1", "sao paulo", "SP"),
            ("c_2016_2", "u2016_2", "rio de janeiro", "RJ"),
            ("c_2017_1", "u2017_1", "curitiba", "PR"),
            ("c_2017_2", "u2017_2", "belo horizonte", "MG"),
            ("c_2018_1", "u2018_1", "salvador", "BA"),
            ("c_2018_2", "u2018_2", "fortaleza", "CE"),
            ("c_2017_3", "u2017_3", "porto alegre", "RS"),
            ("c_2018_3", "u2018_3", "recife", "PE"),
        ],
    ),
    "dim_product": (
        ["product_id", "product_category_name", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"],
        [
            ("p_2016_1", "books_general", _m(250), _m(22), _m(3), _m(15)),
            ("p_2016_2", "toys_babies", _m(300), _m(10), _m(10), _m(10)),
            ("p_2017_1", "computers_accessories", _m(1500), _m(40), _m(20), _m(30)),
            ("p_2017_2", "automotive", _m(1200), _m(60), _m(30), _m(40)),
            ("p_2018_1", "fashion_bags_accessories", _m(600), _m(20), _m(25), _m(15)),
            ("p_2018_2", "health_beauty", _m(500), _m(15), _m(8), _m(12)),
            ("p_2018_3", "sports", _m(1000), _m(50), _m(25), _m(25)),
            ("p_2017_3", "furniture_living_room", _m(5000), _m(150), _m(75), _m(80)),
        ],
    ),
    "dim_seller": (
        ["seller_id", "seller_city", "seller_state"],
        [
            ("s_2016_1", "porto alegre", "RS"),
            ("s_2016_2", "manaus", "AM"),
            ("s_2017_1", "brasilia", "DF"),
            ("s_2017_2", "niteroi", "RJ"),
            ("s_2018_1", "curitiba", "PR"),
            ("s_2018_2", "guarulhos", "SP"),
            ("s_2017_3", "belo horizonte", "MG"),
            ("s_2018_3", "salvador", "BA"),
        ],
    ),
    "dim_order": (
        [
            "order_id",
            "order_status",
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ],
        [
            ("o_2016_1", "delivered", _t("2016-11-05 09:15:00"), _t("2016-11-05 10:00:00"), _t("2016-11-10 08:00:00"), _t("2016-11-15 17:00:00"), _t("2016-11-14 17:00:00")),
            ("o_2016_2", "canceled", _t("2016-12-22 14:20:00"), None, None, None, _t("2016-12-28 17:00:00")),
            ("o_2017_1", "delivered", _t("2017-07-10 12:34:00"), _t("2017-07-10 13:00:00"), _t("2017-07-15 09:00:00"), _t("2017-07-20 17:00:00"), _t("2017-07-18 17:00:00")),
            ("o_2017_2", "shipped", _t("2017-11-25 16:45:00"), _t("2017-11-25 17:10:00"), _t("2017-11-30 11:00:00"), _t("2017-12-04 17:00:00"), _t("2017-12-03 17:00:00")),
            ("o_2018_1", "delivered", _t("2018-01-12 10:05:00"), _t("2018-01-12 10:45:00"), _t("2018-01-17 09:30:00"), _t("2018-01-22 17:00:00"), _t("2018-01-20 17:00:00")),
            ("o_2018_2", "delivered", _t("2018-09-30 11:30:00"), _t("2018-09-30 12:00:00"), _t("2018-10-05 08:00:00"), _t("2018-10-10 17:00:00"), _t("2018-10-09 17:00:00")),
            ("o_2017_3", "delivered", _t("2017-05-22 09:00:00"), _t("2017-05-22 10:00:00"), _t("2017-05-27 08:00:00"), _t("2017-05-30 17:00:00"), _t("2017-05-29 17:00:00")),
        ],
    ),
    "dim_geolocation": (
        ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state", "latitude", "longitude"],
        [
            ("11000", "santos", "SP", -23.9540, -46.3333),
            ("22000", "rio de janeiro", "RJ", -22.9083, -43.1964),
            ("30000", "belo horizonte", "MG", -19.9208, -43.9378),
            ("40000", "salvador", "BA", -12.9714, -38.5014),
            ("50000", "recife", "PE", -8.0476, -34.8770),
            ("60000", "fortaleza", "CE", -3.7172, -38.5431),
            ("70000", "brasilia", "DF", -15.7942, -47.8822),
        ],
    ),
    "fact_order_items": (
        ["order_id", "product_id", "seller_id", "customer_id", "date_key", "price", "freight_value", "payment_value", "review_score", "quantity"],
        [
            ("o_2016_1", "p_2016_1", "s_2016_1", "c_2016_1", 1, _m(30), _m(5), _m(35), 4, 1),
            ("o_2016_2", "p_2016_2", "s_2016_2", "c_2016_2", 2, _m(25), _m(4), _m(29), None, 2),
            ("o_2017_1", "p_2017_1", "s_2017_1", "c_2017_1", 3, _m(200), _m(20), _m(220), 5, 1),
            ("o_2017_2", "p_2017_2", "s_2017_2", "c_2017_2", 4, _m(150), _m(15), _m(165), 3, 1),
            ("o_2018_1", "p_2018_1", "s_2018_1", "c_2018_1", 5, _m(60), _m(10), _m(70), 4, 2),
            ("o_2018_2", "p_2018_2", "s_2018_2", "c_2018_2", 6, _m(45), _m(7), _m(52), 5, 1),
            ("o_2017_3", "p_2017_3", "s_2017_3", "c_2017_3", 10, _m(300), _m(30), _m(330), 4, 1),
        ],
    ),
    "fact_order_delivery": (
        ["order_id", "customer_id", "date_key", "geolocation_id", "num_items", "total_order_value",
         "order_estimated_delivery_days", "order_actual_delivery_days", "delivery_delay_days"],
        [
            ("o_2016_1", "c_2016_1", 1, 1, 1, _m(35), 9, 11, 2),
            ("o_2016_2", "c_2016_2", 2, 2, 2, _m(29), 6, None, None),
            ("o_2017_1", "c_2017_1", 3, 3, 1, _m(220), 8, 10, 2),
            ("o_2017_2", "c_2017_2", 4, 4, 1, _m(165), 7, 8, 1),
            ("o_2018_1", "c_2018_1", 5, 5, 2, _m(70), 7, 9, 2),
            ("o_2018_2", "c_2018_2", 6, 6, 1, _m(52), 5, 5, 0),
            ("o_2017_3", "c_2017_3", 10, 7, 1, _m(330), 7, 8, 1),
        ],
    ),
}


def sample_table(spark: SparkSession, name: str) -> DataFrame:
    """One table's sample rows with keys 1..N in the listed order."""
    spec = WAREHOUSE[name]
    cols, rows = SAMPLE_ROWS[name]
    types = dict(spec.columns)
    schema = ", ".join([f"{spec.key} bigint"] + [f"{c} {types[c]}" for c in cols])
    keyed = [(i + 1, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(keyed, schema)
    missing = [c for c in spec.column_names if c not in df.columns]
    for c in missing:
        default = spec.defaults.get(c)
        df = df.withColumn(c, (F.lit(int(default)) if default else F.lit(None)).cast(types[c]))
    return df.select(*spec.column_names)


def load_sample(store: StoredWarehouse) -> DataFrame:
    """Append the sample rows to the eight tables of ``store``; return counts."""
    store.create()
    for name in WAREHOUSE:
        store.append(name, sample_table(store.spark, name))
    return store.row_counts(list(WAREHOUSE))
