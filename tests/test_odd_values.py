"""Values at the edge of what the jobs accept. All rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from loomledger.functions.components import components
from loomledger.operators.order_actions import applied_fulfillments
from loomledger.sources.demand_csv import parse_local_time
from loomledger.sources.product_pages import product_images


def test_a_long_chain_is_one_component(spark):
    links = spark.range(700).select(((F.col("id") * 7919) % 701).alias("a"), ((F.col("id") * 7919 + 7919) % 701).alias("b"))
    rows = components(links, "a", "b").collect()
    assert len(rows) == 701 and {r.root for r in rows} == {0}


def test_the_image_tag_names_its_own_source(spark):
    pages = ['<img data-src="https://a/product0.jpg"><img src="https://a/product1.jpg" data-src="https://b/product2.jpg">',
             '<img src="http://a/product.jpg"><img alt="x" src="https://cdn.x/a.jpg">', '<img src="https://product">']
    rows = spark.createDataFrame([(i, "p", 200, h) for i, h in enumerate(pages)],
                                 "page_id int, product string, status_code int, html string")
    assert [r.image_url for r in product_images(rows).orderBy("page_id").collect()] == [
        "https://a/product1.jpg", None, None]


def test_order_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2025-03-09 02:30:00",), ("2025-13-09 02:30:00",), ("9 March",)], "t string")
        found = [r.t for r in rows.select(parse_local_time(F.col("t")).cast("string").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2025-03-09 02:30:00", None, None]


def test_the_first_fulfilment_of_an_id_stays(spark):
    orders = spark.createDataFrame([("A", 1)], "store_prefix string, order_id bigint")
    actions = spark.createDataFrame(
        [(n, "A", 1, "fulfill", f"T{n}", "c", "u", dt.datetime(2025, 1, n), True, 9) for n in (1, 2)],
        "seq bigint, store_prefix string, order_id bigint, action string, tracking_number string, tracking_company string, "
        "tracking_url string, acted_at timestamp, accepted boolean, fulfillment_id bigint")
    none = orders.withColumn("fulfillment_id", F.lit(0).cast("bigint"))
    assert [r.tracking_number for r in applied_fulfillments(orders, actions, none).collect()] == ["T1"]
