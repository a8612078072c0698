"""Demand jobs: parsing uploads, matching products to blanks and the import outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomledger.operators import demand as demand_ops
from loomledger.operators import demand_corrections, mapping_suggestions, quality
from loomledger.operators.classify import classify_titles
from loomledger.operators.matching import resolve_pairs
from loomledger.sources import demand_csv, product_pages
from loomledger.tables import Tables


def _import(spark: SparkSession, folder: str) -> demand_ops.DemandImport:
    t = Tables(spark, folder)
    return demand_ops.DemandImport(t.csv_uploads, t.sku_mappings, t.blanks, t.keyword_rules)


def parse_demand_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed demand rows of every demand upload."""
    return demand_csv.parse_demand_csv(Tables(spark, folder).csv_uploads)


def dedupe_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of uploads and sheet pulls, flagged when already imported."""
    t = Tables(spark, folder)
    return demand_ops.dedupe_batches(t.csv_uploads, t.demand_sheet_cells)


def dedupe_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows of kept uploads, flagged fresh for the first row of each order id."""
    return demand_ops.dedupe_demand(Tables(spark, folder).csv_uploads)


def classify_products(spark: SparkSession, folder: str) -> DataFrame:
    """Garment, colour and suggested blank name for each distinct demand product."""
    t = Tables(spark, folder)
    return classify_titles(demand_csv.parse_demand_csv(t.csv_uploads), t.keyword_rules, "product")


def resolve_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """The blank and tier matched for each distinct demand (product, size)."""
    t = Tables(spark, folder)
    return resolve_pairs(demand_csv.parse_demand_csv(t.csv_uploads), t.sku_mappings, t.blanks,
                         t.keyword_rules)


def import_demand_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The stored demand after importing every upload: one row per fresh order id."""
    return _import(spark, folder).demand()


def learn_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Mappings the upload import saves from keyword matches."""
    return _import(spark, folder).learned_mappings()


def deduct_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock deductions of the upload import with running balances."""
    return _import(spark, folder).movements().drop("uploaded_at", "upload_id", "row_no")


def import_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, deducted, unmatched and skipped per imported upload."""
    return _import(spark, folder).batches()


def match_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh demand rows per upload day by matching tier."""
    return _import(spark, folder).match_rate_by_day()


def product_images(spark: SparkSession, folder: str) -> DataFrame:
    """Reference image address of each fetched product page."""
    return product_pages.product_images(Tables(spark, folder).product_pages)


def unmapped_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Pending unmatched products with counts, keyword hints and images."""
    t = Tables(spark, folder)
    queue = _import(spark, folder).unmapped_rows()
    return demand_ops.unmapped_queue(queue, t.keyword_rules, t.product_pages)


def triage_unmapped(spark: SparkSession, folder: str) -> DataFrame:
    """The unmatched queue after operators' map and skip decisions."""
    return demand_corrections.triaged_queue(_import(spark, folder), Tables(spark, folder).inventory_events)


def suggest_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """For each unmatched product and size, the most similarly titled mapped product and its blank."""
    imp = _import(spark, folder)
    columns = ["product", "size", "blank_id"]
    saved = imp.mappings.select(columns).unionByName(imp.learned_mappings().select(columns))
    return mapping_suggestions.suggest_mappings(imp.unmapped_rows(), saved)


def demand_stock_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Units to put back for orders cancelled after the import, and to deduct for products mapped after it."""
    return demand_corrections.import_corrections(_import(spark, folder), Tables(spark, folder).inventory_events).drop("listed")


def validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every constraint violation of the blanks, mappings and imported demand."""
    t = Tables(spark, folder)
    return quality.validate_tables(t.blanks, t.sku_mappings, _import(spark, folder).demand())
