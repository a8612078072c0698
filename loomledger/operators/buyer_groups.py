"""Linking customer records across stores into buyer groups.

A normalised email or phone number is an *identity* that links every customer
who used it. Each identity links its customers to the least of them, one row
for each, and groups are the connected components of these links, however long
the chain between two customers is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomledger.functions.components import components
from loomledger.functions.lineage import cut
from loomledger.functions.text import strip


def identities(orders: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, identity)`` pairs from the orders."""
    email = F.lower(strip(F.col("customer_email")))
    digits = F.regexp_replace(F.coalesce(F.col("customer_phone"), F.lit("")), r"[^0-9]", "")
    phone = F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))
    base = orders.filter(F.col("customer_id").isNotNull()).select("customer_id", email.alias("e"), phone.alias("p"))
    by_email = base.filter(F.col("e").isNotNull() & (F.col("e") != "")).select(
        "customer_id", F.concat(F.lit("e:"), F.col("e")).alias("identity"))
    by_phone = base.filter(F.col("p").isNotNull()).select(
        "customer_id", F.concat(F.lit("p:"), F.col("p")).alias("identity"))
    return by_email.unionByName(by_phone).distinct()


def buyer_groups(orders: DataFrame) -> DataFrame:
    """``(customer_id, group_id, group_size)``; ``group_id`` is the least id in the group."""
    nodes = orders.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    used = cut(identities(orders))
    least = used.groupBy("identity").agg(F.min("customer_id").alias("least"))
    roots = components(used.join(least, "identity"), "customer_id", "least").withColumnRenamed("node", "customer_id")
    labels = nodes.join(roots, "customer_id", "left").select("customer_id", F.coalesce("root", "customer_id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("group_id"), "group_size")
