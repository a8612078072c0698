"""Landed order-feed fetches.

Each input row is one fetch of one order from a store's feed: the HTTP status
and, on success, the order as JSON text. The reader parses each payload once
into a VARIANT and tags the row:

* ``fetch_failed`` -- the fetch did not return HTTP 200;
* ``ok``           -- the payload is a JSON object with an integer ``id``;
* ``bad_payload``  -- anything else (truncated or otherwise invalid JSON).

Only ``ok`` rows are *counted*: they feed the order snapshot. Arrival order is
``(fetched_at, page_no, position)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomledger.functions.json_fields import field, is_integer
from loomledger.functions.parallel import spread, with_computed

FETCH_COLUMNS = ["store_prefix", "run_id", "page_no", "position", "fetched_at", "http_status"]


def arrival() -> Column:
    """Sort key of a fetch: later arrival compares greater."""
    return F.struct("fetched_at", "page_no", "position")


def parse_fetches(payloads: DataFrame) -> DataFrame:
    """Every fetch with its parsed document, order id and status; no row is dropped."""
    doc = F.when(F.col("http_status") == 200, F.try_parse_json("payload"))
    parsed = with_computed(spread(payloads.select(*FETCH_COLUMNS, "payload")), "doc", doc)
    ok = is_integer(F.col("doc"), "$.id")
    status = (F.when(F.col("http_status") != 200, F.lit("fetch_failed"))
              .when(ok, F.lit("ok"))
              .otherwise(F.lit("bad_payload")))
    return parsed.select(
        *FETCH_COLUMNS, "payload", "doc",
        F.when(ok, field(F.col("doc"), "$.id", "bigint")).alias("order_id"),
        status.alias("status"),
    )


def read_order_feed(payloads: DataFrame) -> DataFrame:
    """One tagged row per fetch, duplicates kept."""
    return parse_fetches(payloads).select(
        *FETCH_COLUMNS, "order_id", "status")


def counted_payloads(payloads: DataFrame) -> DataFrame:
    """The fetches that count (HTTP 200, a JSON object with an integer id), typed.

    Each row is one counted fetch: its order key, arrival fields, ``o`` (the
    wide order row), ``lines`` and ``ships`` (typed line and shipment entries).
    Only these typed fields -- not the whole document, which carries many
    fields no job reads -- cross the shuffle, which partitions by order key
    once so the order, line and shipment aggregations of a job all reuse it.
    Columns a job does not read are pruned before the exchange.
    """
    return typed_counted(parse_fetches(payloads)).repartition("store_prefix", "order_id")


def typed_counted(fetches: DataFrame) -> DataFrame:
    """The counted ones of already parsed fetches, typed and left where they are."""
    from loomledger.operators.orders import typed_fetch_columns
    ok = fetches.filter(F.col("status") == "ok")
    return ok.select("store_prefix", "order_id", "run_id", "page_no", "position", "fetched_at",
                     *typed_fetch_columns(F.col("doc")))


def typed_fetches(payloads: DataFrame) -> DataFrame:
    """Every fetch with its status and typed order fields, for jobs that write several tables.

    ``payload`` stays only where the fetch doesn't count, as its error text.
    Rows with status ``ok`` serve wherever counted fetches are asked for.
    """
    from loomledger.operators.orders import typed_fetch_columns
    ok = F.col("status") == "ok"
    parsed = parse_fetches(payloads).withColumn("doc", F.when(ok, F.col("doc")))
    return parsed.select(*FETCH_COLUMNS, "order_id", "status", F.when(~ok, F.col("payload")).alias("payload"),
                         *typed_fetch_columns(F.col("doc")))


def quarantined_fetches(fetches: DataFrame) -> DataFrame:
    """Failed fetches and unparsable payloads among ``fetches``, as errors of their store and run."""
    return (fetches
            .filter(F.col("status") != "ok")
            .select(*FETCH_COLUMNS, "status", F.col("payload").alias("error_text")))
