"""Raw readers: CSV text with quoted newlines and tokens, and arrival order."""

import os

import pyarrow.parquet as pq

from orderlens.plans.warehouse import WarehouseBuilder
from orderlens.sources.raw import open_raw, read_raw_csv


def test_csv_quotes_newlines_tokens_and_zip_text(spark, tmp_dir):
    # Made-up review and customer rows for the test.
    reviews = (
        "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n"
        'r1,o1,5,"ok","line one\nline two, with ""quotes""",2017-01-01 00:00:00,2017-01-02 10:00:00\n'
        "r2,o2,NA,,,2017-01-01 00:00:00,2017-01-02 10:00:00\n"
    )
    customers = (
        "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state,extra\n"
        "c1,u1,01037,NA,SP,x\n"
        "c2,u2,01038,N/A,null,y\n"
        "c1,u1,01037,later,RJ,z\n"
    )
    names = {"raw_order_reviews": "reviews_export.csv", "raw_customers": "customers_export.csv"}
    for name, text in [("raw_order_reviews", reviews), ("raw_customers", customers)]:
        with open(os.path.join(tmp_dir, names[name]), "w", encoding="utf-8") as f:
            f.write(text)
    r = read_raw_csv(spark, os.path.join(tmp_dir, names["raw_order_reviews"]), "raw_order_reviews").collect()
    assert len(r) == 2
    assert r[0].review_comment_message == 'line one\nline two, with "quotes"' and r[0].review_score == 5
    assert r[1].review_score is None and r[1].review_comment_title is None
    raw = open_raw(spark, tmp_dir, fmt="csv", csv_names=names)
    c = raw.table("raw_customers").orderBy("_src_ord").collect()
    assert [x.customer_zip_code_prefix for x in c] == ["01037", "01038", "01037"]
    assert c[0].customer_city is None and c[1].customer_state is None
    dims = {d.customer_id: d for d in WarehouseBuilder(raw).dim_customer.collect()}
    assert (dims["c1"].customer_city, dims["c1"].customer_state, dims["c1"].customer_key) == ("Unknown", "SP", 1)
    assert (dims["c2"].customer_city, dims["c2"].customer_state, dims["c2"].customer_key) == ("Unknown", "Unknown", 2)


def test_parquet_arrival_order_spans_files(spark, data_dir, tmp_dir):
    src = pq.read_table(os.path.join(data_dir, "odd", "raw_sellers.parquet"))
    folder = os.path.join(tmp_dir, "raw_sellers.parquet")
    os.makedirs(folder)
    # Two files: part-a holds the first half, part-b the rest; file order comes before row order.
    half = src.num_rows // 2
    pq.write_table(src.slice(half), os.path.join(folder, "part-b.parquet"))
    pq.write_table(src.slice(0, half), os.path.join(folder, "part-a.parquet"))
    ids = src.column("seller_id").to_pylist()
    got = open_raw(spark, tmp_dir).table("raw_sellers").orderBy("_src_ord").select("seller_id").collect()
    assert [g.seller_id for g in got] == ids
    keys = WarehouseBuilder(open_raw(spark, tmp_dir)).dim_seller.orderBy("seller_key").select("seller_id").collect()
    assert [k.seller_id for k in keys] == list(dict.fromkeys(ids))
