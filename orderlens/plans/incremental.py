"""Bring a stored warehouse up to date with newly arrived raw rows.

The result equals a full refresh over all rows that ever arrived, but the work grows with
the new rows: known ids are left out, keys continue, and stored facts are rewritten only in
the blocks of purchase dates where something changed.

New rows count as arrived after all earlier ones. What a load can't place yet is kept for
later loads: lines whose order, product or seller is still unknown, and the first review of
each order. The first load of an empty warehouse is an update like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.dedup import first_by_arrival
from orderlens.operators.keys import with_dense_key
from orderlens.plans import warehouse as build
from orderlens.plans.quality import require_no_violations
from orderlens.schema import WAREHOUSE
from orderlens.session import staged
from orderlens.sources.raw import ORD, RawSource
from orderlens.sources.versioned import Part, Snapshot, VersionedWarehouse, date_block

ITEM_KEY = ["order_id", "product_id", "seller_id"]


def update(raw: RawSource, store: VersionedWarehouse) -> DataFrame:
    """Add the rows of ``raw`` to the warehouse and report what changed.

    Returns one row per table: ``table_name``, ``rows_before``, ``rows_after``, ``rows_added`` and
    ``rows_changed``, the stored rows that got another value. All rules are checked on the updated
    tables before they replace the old ones; a violation raises an error and changes nothing. An
    update that stops part-way changes nothing either and can be run again.
    """
    old = store.snapshot()
    orders = staged(_unseen(build.clean_orders(raw.table("raw_orders")), old, "dim_order", "order_id"), "new_orders")
    new = old.changed(_new_dimension_rows(raw, orders, old, store))

    lines = raw.table("raw_order_items").select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", _after(old.version))
    new, orders_changed = _merged(new, store, "fact_order_delivery", *_delivery_rows(orders, lines, old, new))

    reviews = staged(_unseen(build.first_reviews(raw.table("raw_order_reviews")), old, "first_reviews", "order_id"), "new_reviews")
    new = new.changed(store.stage("first_reviews", reviews))
    placed = staged(_placed(old.table("waiting_items").unionByName(lines), new), "placed_lines")
    waiting = store.stage("waiting_items", placed.where("not known"))
    changed, added = _rescored_items(reviews, old, new), _new_items(placed.where("known"), old, new)
    new, items_changed = _merged(new, store, "fact_order_items", changed, added)
    new = new.changed(waiting, {("waiting_items", None)})

    require_no_violations({name: new.table(name) for name in WAREHOUSE})
    return _report(old, store.publish(new), {"fact_order_delivery": orders_changed, "fact_order_items": items_changed})


def _after(version: int):
    """Arrival order of new rows, behind the rows of all earlier loads."""
    file = F.concat(F.lit(f"{version:010d} "), F.col(f"{ORD}.file"))
    return F.struct(file.alias("file"), F.col(f"{ORD}.block").alias("block"), F.col(f"{ORD}.row").alias("row")).alias(ORD)


def _unseen(rows: DataFrame, old: Snapshot, table: str, column: str) -> DataFrame:
    """Rows whose ``column`` the stored table doesn't hold yet. A null counts as a value."""
    seen = old.table(table).select(F.col(column).alias("_seen"))
    # Plain equality keeps rows where they are, if they are already dealt by this column; nulls are looked up apart.
    null_seen = seen.where("_seen is null").select(F.count(F.lit(1)) > 0).scalar()
    return rows.join(seen, F.col(column) == F.col("_seen"), "left_anti").where(F.col(column).isNotNull() | ~null_seen)


def _continued(rows: DataFrame, old: Snapshot, table: str) -> DataFrame:
    """Rows numbered from 1, with keys that continue those of the stored table."""
    key = WAREHOUSE[table].key
    top = old.table(table).agg(F.max(key)).first()[0] or 0
    return rows.withColumn(key, F.col(key) + top)


def _numbered(rows: DataFrame, old: Snapshot, table: str) -> DataFrame:
    """New facts with keys in the order in which they are staged here.

    A fact's key need only be unique, and this order spares a shuffle and a second run of the joins."""
    key, place = WAREHOUSE[table].key, F.struct(F.col("_metadata.file_path").alias("file"), F.lit(0).cast("long").alias("block"), F.col("_metadata.row_index").alias("row"))
    facts = staged(rows.select([c for c in WAREHOUSE[table].column_names if c != key]), f"new-{table}")
    return _continued(with_dense_key(facts.select("*", place.alias(ORD)), key, contiguous=True), old, table)


def _new_dimension_rows(raw: RawSource, orders: DataFrame, old: Snapshot, store: VersionedWarehouse) -> list[Part]:
    dated = orders.withColumn("full_date", F.to_date("order_purchase_timestamp"))
    rows = {
        "dim_date": build.dim_date(_unseen(dated, old, "dim_date", "full_date")),
        "dim_customer": build.dim_customer(_unseen(raw.table("raw_customers"), old, "dim_customer", "customer_id")),
        "dim_product": build.dim_product(_unseen(raw.table("raw_products"), old, "dim_product", "product_id")),
        "dim_seller": build.dim_seller(_unseen(raw.table("raw_sellers"), old, "dim_seller", "seller_id")),
        "dim_order": build.dim_order(orders),
        "dim_geolocation": build.dim_geolocation(raw.table("raw_geolocation")),
    }
    return [part for name, new in rows.items() for part in store.stage(name, _continued(new, old, name))]


def _delivery_rows(orders: DataFrame, lines: DataFrame, old: Snapshot, new: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Stored orders that got more lines, with their new totals, and the facts of new orders."""
    more = lines.groupBy("order_id").agg(F.count("order_item_id").alias("_n"), F.coalesce(F.sum("price"), F.lit(0)).alias("_total"))
    more = more.where("_n > 0 or _total <> 0")
    changed = old.fact_order_delivery.join(more, "order_id")
    changed = changed.withColumns({"num_items": F.col("num_items") + F.col("_n"), "total_order_value": F.col("total_order_value") + F.col("_total")})
    # Lines that came before their order have waited for it.
    all_lines = old.table("waiting_items").unionByName(lines)
    return changed, _numbered(build.fact_order_delivery(orders, all_lines, new.dim_date, keys=False), old, "fact_order_delivery")


def _placed(lines: DataFrame, new: Snapshot) -> DataFrame:
    """Lines with their order's customer and date, and whether order, product and seller are all known."""
    orders = new.fact_order_delivery.select("order_id", "customer_id", "date_key", F.lit(True).alias("_order"))
    orders = orders.join(lines.select("order_id"), "order_id", "left_semi")  # few new lines then spare a shuffle of all orders
    products = new.dim_product.select("product_id", F.lit(True).alias("_product"))
    sellers = new.dim_seller.select("seller_id", F.lit(True).alias("_seller"))
    found = lines.join(orders, "order_id", "left").join(products, "product_id", "left").join(sellers, "seller_id", "left")
    known = F.col("_order").isNotNull() & F.col("_product").isNotNull() & F.col("_seller").isNotNull()
    return found.select(*lines.columns, "customer_id", "date_key", known.alias("known"))


def _new_items(lines: DataFrame, old: Snapshot, new: Snapshot) -> DataFrame:
    """Item facts of the lines whose order, product and seller are not stored together yet."""
    stored = old.table("fact_order_items", _blocks(lines)).select(ITEM_KEY)
    fresh = first_by_arrival(lines.drop("order_item_id", "known"), ITEM_KEY).join(stored, ITEM_KEY, "left_anti")
    scored = fresh.join(new.table("first_reviews"), "order_id", "left")
    facts = scored.withColumns({"payment_value": F.lit(None).cast("decimal(18,2)"), "quantity": F.lit(1)})
    return _numbered(facts, old, "fact_order_items")


def _rescored_items(reviews: DataFrame, old: Snapshot, new: Snapshot) -> DataFrame:
    """Stored item facts whose order got its first review now."""
    scores = reviews.where("review_score is not null").withColumnRenamed("review_score", "_score")
    touched = scores.join(new.fact_order_delivery.select("order_id", "date_key"), "order_id")
    return old.table("fact_order_items", _blocks(touched)).join(scores, "order_id").withColumn("review_score", F.col("_score"))


def _blocks(rows: DataFrame) -> set[int]:
    """The date blocks that rows fall into: a few per year, however many rows there are."""
    return {r[0] for r in rows.select(date_block()).distinct().collect()}


def _merged(new: Snapshot, store: VersionedWarehouse, table: str, changed: DataFrame, added: DataFrame) -> tuple[Snapshot, DataFrame]:
    """The snapshot with changed and added rows in a fact table, and the changed rows."""
    key = WAREHOUSE[table].key
    changed = staged(changed.select(WAREHOUSE[table].column_names), f"changed-{table}")
    blocks = _blocks(changed)
    parts = store.stage(table, added)
    if blocks:
        kept = new.table(table, blocks).join(changed.select(key), key, "left_anti")
        parts += store.stage(table, kept.unionByName(changed))
    return new.changed(parts, {(table, b) for b in blocks}), changed


def _report(old: Snapshot, new: Snapshot, changed: dict[str, DataFrame]) -> DataFrame:
    def size(rows: DataFrame):
        return rows.select(F.count(F.lit(1))).scalar()

    none = F.lit(0).cast("long")
    cells = [
        F.struct(
            F.lit(name).alias("table_name"), size(old.table(name)).alias("rows_before"), size(new.table(name)).alias("rows_after"),
            (size(changed[name]) if name in changed else none).alias("rows_changed"),
        )
        for name in WAREHOUSE
    ]
    rows = new.spark.range(1).select(F.explode(F.array(*cells)).alias("r")).select("r.*")
    return rows.select("table_name", "rows_before", "rows_after", (F.col("rows_after") - F.col("rows_before")).alias("rows_added"), "rows_changed")
