"""Demand import from uploaded files: dedupe, match, deduct, queue and log.

Uploads apply in ``(uploaded_at, upload_id)`` order and rows in file order. A
file whose bytes equal an earlier file's is skipped whole. A row is *fresh*
when no earlier row (of files not skipped) has its order id; one fresh row is
one unit of demand. Fresh rows matched to a blank deduct one unit each, and
unmatched ones join the pending queue.

Every step is a set operation over all files at once; "earlier" is expressed
as the least arrival key per group, found by aggregation and joined back, so a
heavily repeated key never lands in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomledger.functions.ordering import running_sum
from loomledger.functions.parallel import spread
from loomledger.functions.staging import join_small, staged
from loomledger.operators.classify import classify_titles
from loomledger.operators.matching import resolve_pairs
from loomledger.sources.demand_csv import demand_uploads, listed_orders, parse_demand_csv
from loomledger.sources.product_pages import latest_image_per_product


def fingerprint(content: Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(content.cast("binary"), 256)


def _first_per_group(df: DataFrame, group: list[str], order: Column, flag: str) -> DataFrame:
    """Add boolean ``flag``: true on the row whose ``order`` is least within its group."""
    firsts = df.groupBy(*group).agg(F.min(order).alias("_least"))
    return (df.join(firsts, group, "left")
            .withColumn(flag, F.col("_least") == order).drop("_least"))


def upload_fingerprints(uploads: DataFrame) -> DataFrame:
    """Demand uploads with their fingerprint and whether an earlier upload had the same bytes."""
    files = demand_uploads(uploads).select(
        "upload_id", "uploaded_at", "file_name", fingerprint(F.col("content")).alias("fingerprint"))
    marked = _first_per_group(files, ["fingerprint"], F.struct("uploaded_at", "upload_id"), "_first")
    return marked.withColumn("duplicate", ~F.col("_first")).drop("_first")


def pull_fingerprint(tab: Column, pulled_on: Column) -> Column:
    return F.sha2(F.concat(tab, F.lit("_"), F.date_format(pulled_on, "yyyy-MM-dd")).cast("binary"), 256)


def pull_fingerprints(cells: DataFrame) -> DataFrame:
    """Distinct sheet pulls ``(tab, pulled_on)`` with fingerprint and repeat flag."""
    pulls = cells.select("tab", "pulled_on").distinct()
    marked = pulls.withColumn("fingerprint", pull_fingerprint(F.col("tab"), F.col("pulled_on")))
    marked = _first_per_group(marked, ["fingerprint"], F.struct("pulled_on", "tab"), "_first")
    return marked.withColumn("duplicate", ~F.col("_first")).drop("_first")


def dedupe_batches(uploads: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per demand upload and per sheet pull, flagged when already imported."""
    files = upload_fingerprints(uploads).select(
        F.lit("upload").alias("kind"), "upload_id", F.lit(None).cast("string").alias("tab"),
        F.lit(None).cast("date").alias("pulled_on"), "fingerprint", "duplicate")
    pulls = pull_fingerprints(cells).select(
        F.lit("sheet").alias("kind"), F.lit(None).cast("bigint").alias("upload_id"), "tab", "pulled_on",
        "fingerprint", "duplicate")
    return files.unionByName(pulls)


def arrival() -> Column:
    return F.struct("uploaded_at", "upload_id", "row_no")


def imported_rows(uploads: DataFrame) -> DataFrame:
    """Parsed rows of uploads that are not byte-identical repeats, with upload facts."""
    kept = upload_fingerprints(uploads).filter(~F.col("duplicate"))
    return parse_demand_csv(uploads).join(
        kept.select("upload_id", "uploaded_at", "file_name", "fingerprint"), "upload_id")


def mark_fresh(rows: DataFrame) -> DataFrame:
    """Add ``fresh``: the first row with its order id, over all kept files."""
    return _first_per_group(rows, ["order_id"], arrival(), "fresh")


def dedupe_demand(uploads: DataFrame) -> DataFrame:
    return mark_fresh(imported_rows(uploads)).select("upload_id", "row_no", "order_id", "fresh")


class PriorImports:
    """What earlier imports left behind, for importing more files incrementally.

    ``fingerprints`` (fingerprint), ``order_ids`` (order_id), ``taken``
    (blank_id, taken: units already deducted) and ``learned`` (product, size).
    """

    def __init__(self, fingerprints: DataFrame, order_ids: DataFrame, taken: DataFrame, learned: DataFrame):
        self.fingerprints = fingerprints
        self.order_ids = order_ids
        self.taken = taken
        self.learned = learned


class DemandImport:
    """The whole upload import over a set of files, computed once and shared.

    Files are parsed once, repeated ones not at all; the matched rows are
    written to the shared checkpoint folder and every output reads them there.
    ``listed`` holds every row of the kept files, cancelled ones too;
    ``rows`` the others with ``fresh``, and for
    fresh rows the match (``blank_id``, ``tier``, labels). The other outputs
    derive from it. With ``prior`` the files are imported after earlier ones:
    their fingerprints and order ids count as seen and their deductions as
    already taken.
    """

    def __init__(self, uploads: DataFrame, mappings: DataFrame, blanks: DataFrame, rules: DataFrame,
                 max_tier: int = 4, prior: PriorImports | None = None):
        self.uploads = uploads
        self.mappings = mappings
        self.blanks = blanks
        self.rules = rules
        self.prior = prior
        self.fingerprints = upload_fingerprints(uploads)
        if prior is not None:
            seen = prior.fingerprints.select("fingerprint").distinct().withColumn("seen", F.lit(True))
            self.fingerprints = (self.fingerprints.join(seen, "fingerprint", "left")
                                 .withColumn("duplicate", F.col("duplicate") | F.coalesce("seen", F.lit(False)))
                                 .drop("seen"))
        self.fingerprints = staged(self.fingerprints, "uploads")
        kept = self.fingerprints.filter(~F.col("duplicate"))
        files = join_small(spread(demand_uploads(uploads)), kept.select("upload_id"), "upload_id", "left_semi")
        self.listed = staged(listed_orders(files), "demand-rows")
        parsed = self.listed.filter(F.col("status") != "cancelled")
        self.resolution = resolve_pairs(parsed, mappings, blanks, rules, max_tier)
        rows = parsed.join(kept.select("upload_id", "uploaded_at", "file_name", "fingerprint"), "upload_id")
        marked = mark_fresh(rows)
        if prior is not None:
            old = prior.order_ids.select("order_id").distinct().withColumn("old", F.lit(True))
            marked = (marked.join(old, "order_id", "left")
                      .withColumn("fresh", F.col("fresh") & ~F.coalesce("old", F.lit(False))).drop("old"))
        self.rows = staged(marked.join(self.resolution, ["product", "size"], "left"), "matched-demand")

    @property
    def fresh(self) -> DataFrame:
        return self.rows.filter(F.col("fresh"))

    def demand(self) -> DataFrame:
        """The stored demand: one row per fresh order id."""
        return self.fresh.select(
            "order_id", "inventory_id", "product", "brand", "size", "status", "order_date",
            "blank_id", F.col("upload_id").alias("import_batch_id"))

    def learned_mappings(self) -> DataFrame:
        """New mappings saved from keyword matches (tiers 2 to 4) of fresh rows."""
        learned = (self.fresh.filter(F.col("tier").isin(2, 3, 4))
                   .groupBy("product", "size")
                   .agg(F.min_by("brand", arrival()).alias("brand"), F.first("blank_id").alias("blank_id")))
        known = self.mappings.select("product", "size")
        if self.prior is not None:
            known = known.unionByName(self.prior.learned.select("product", "size"))
        return learned.join(known, ["product", "size"], "left_anti") \
            .select("product", "size", "brand", "blank_id")

    def movements(self) -> DataFrame:
        """One ``CSV_DEDUCTION`` of −1 per matched fresh row, with the blank's balance after it."""
        matched = self.fresh.filter(F.col("blank_id").isNotNull())
        counted = running_sum(matched, ["blank_id"], ["uploaded_at", "upload_id"], ["row_no"],
                              F.lit(1), "taken")
        stock = self.blanks.select("blank_id", "current_stock")
        if self.prior is not None:
            before = self.prior.taken.groupBy("blank_id").agg(F.sum("taken").alias("taken_before"))
            stock = (stock.join(before, "blank_id", "left")
                     .select("blank_id", (F.col("current_stock") - F.coalesce("taken_before", F.lit(0)))
                             .alias("current_stock")))
        return counted.join(stock, "blank_id", "left").select(
            "order_id", "blank_id", F.lit("CSV_DEDUCTION").alias("movement_type"),
            F.lit(-1).cast("bigint").alias("quantity"),
            (F.col("current_stock") - F.col("taken")).cast("bigint").alias("balance_after"),
            F.lit("import_batch").alias("reference_type"), F.col("upload_id").alias("reference_id"),
            F.concat(F.lit("Order "), F.col("order_id")).alias("notes"),
            F.to_date("uploaded_at").alias("movement_date"),
            "uploaded_at", "upload_id", "row_no")

    def closing_stock(self) -> DataFrame:
        """Blanks with stock reduced by their deductions (other blanks unchanged)."""
        taken = (self.fresh.filter(F.col("blank_id").isNotNull())
                 .groupBy("blank_id").agg(F.count(F.lit(1)).alias("taken")))
        return (self.blanks.join(taken, "blank_id", "left")
                .withColumn("current_stock", F.col("current_stock") - F.coalesce("taken", F.lit(0)))
                .drop("taken"))

    def batches(self) -> DataFrame:
        """One import batch per kept upload with at least one parsed row."""
        agg = (self.rows.groupBy("upload_id", "fingerprint", "file_name", "uploaded_at")
               .agg(F.count(F.lit(1)).alias("order_count"),
                    F.count_if(F.col("fresh") & F.col("blank_id").isNotNull()).alias("deducted_count"),
                    F.count_if(F.col("fresh") & F.col("blank_id").isNull()).alias("unmapped_count"),
                    F.count_if(~F.col("fresh")).alias("skipped_count")))
        return agg.select(
            F.col("upload_id").alias("batch_id"), F.col("fingerprint").alias("file_hash"), "file_name",
            *[F.col(c).cast("int").alias(c) for c in
              ("order_count", "deducted_count", "unmapped_count", "skipped_count")],
            F.col("uploaded_at").alias("imported_at"))

    def last_listing(self) -> DataFrame:
        """``(order_id, status, listed)``: each order's status in the last row that names it, and where that row is."""
        times = self.fingerprints.filter(~F.col("duplicate")).select("upload_id", "uploaded_at")
        return (join_small(self.listed, times, "upload_id").groupBy("order_id")
                .agg(F.max(F.struct(arrival().alias("listed"), "status")).alias("last"))
                .select("order_id", "last.status", "last.listed"))

    def unmapped_rows(self) -> DataFrame:
        """The pending queue: one row per fresh unmatched demand row."""
        return self.fresh.filter(F.col("blank_id").isNull()).select(
            "product", "brand", "size", F.lit(1).alias("qty"), F.col("upload_id").alias("import_batch_id"),
            F.lit("pending").alias("status"), F.col("uploaded_at").alias("import_date"),
            "order_id", "row_no")

    def match_rate_by_day(self) -> DataFrame:
        tier = F.col("tier")
        return (self.fresh.groupBy(F.to_date("uploaded_at").alias("upload_day"))
                .agg(F.count(F.lit(1)).alias("fresh_rows"),
                     *[F.count_if(tier == n).alias(f"tier{n}") for n in (1, 2, 3, 4)],
                     F.count_if(tier.isNull()).alias("unmatched"))
                .select("upload_day", *[F.col(c).cast("bigint") for c in
                                        ("fresh_rows", "tier1", "tier2", "tier3", "tier4", "unmatched")]))


def unmapped_queue(queue: DataFrame, rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Pending (product, size) pairs with row counts, keyword hints and, if no garment, an image."""
    pending = queue.filter(F.col("status") == "pending")
    pairs = pending.groupBy("product", "size").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    labels = classify_titles(pairs, rules, "product").select(
        "product", F.col("garment_type").alias("suggested_garment"), F.col("color").alias("suggested_color"))
    images = latest_image_per_product(pages)
    joined = pairs.join(labels, "product", "left").join(images, "product", "left")
    return joined.select(
        "product", "size", "row_count", "suggested_garment", "suggested_color",
        F.when(F.col("suggested_garment").isNull(), F.col("image_url")).alias("image_url")).orderBy("product", "size")
