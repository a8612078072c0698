"""One-pass estimates over live orders: distinct buyers, order-value quantiles,
heavy-hitter products.

Distinct buyers use HyperLogLog++ (``approx_count_distinct``) at 1% relative
standard deviation; quantiles use Spark's Greenwald-Khanna summary
(``percentile_approx``) with a rank error of n/10,000. Both merge partial
sketches map-side, so a store holding a large share of orders costs one
sketch, not one task's worth of raw rows. Heavy hitters are found with an
exact grouped sum, which is itself a single map-side-combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomledger.functions.text import strip
from loomledger.operators.orders import ORDER_KEY, is_live, order_day

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.01


def approx_distinct_buyers(orders: DataFrame) -> DataFrame:
    """Estimated distinct buyer emails per store and month over live orders."""
    email = F.lower(strip(F.col("email")))
    live = orders.filter(is_live()).select("store_prefix", F.trunc(order_day(), "month").alias("month"),
                                           F.when(email != "", email).alias("buyer"))
    return (live.groupBy("store_prefix", "month")
            .agg(F.approx_count_distinct("buyer", rsd=DISTINCT_RSD).cast("bigint").alias("buyers_est")))


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of live order value per store."""
    q = F.percentile_approx(F.col("total_price").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_store = (orders.filter(is_live()).groupBy("store_prefix")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")))
    return per_store.select("store_prefix", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                            F.col("q")[2].alias("p99"))


def heavy_hitter_products(orders: DataFrame, items: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Titles with at least ``share`` of all units sold in live orders."""
    lines = (items.join(orders.filter(is_live()).select(*ORDER_KEY), ORDER_KEY, "left_semi")
             .select(F.lower(strip(F.col("title"))).alias("title"), "quantity"))
    total = lines.agg(F.sum("quantity")).scalar()
    lines = lines.filter(F.col("title").isNotNull())
    per_title = lines.groupBy("title").agg(F.sum("quantity").cast("bigint").alias("units_est"))
    share_est = F.col("units_est").cast("double") / total.cast("double")
    return (per_title.select("title", "units_est", share_est.alias("share_est"))
            .filter(F.col("share_est") >= F.lit(share)))
