"""The scheduled import of pulled demand sheet tabs.

Pulls apply in ``(pulled_on, tab)`` order and rows by ``row_no``. A pull whose
``(tab, pulled_on)`` fingerprint was imported before is skipped. Matching uses
tiers 1 to 3 only, the scheduled import stores no brand, inventory id or order
date, and it saves only tier-2 matches as mappings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomledger.functions.ordering import running_sum
from loomledger.operators.demand import pull_fingerprints
from loomledger.operators.matching import resolve_pairs
from loomledger.sources.demand_sheets import GRID, parse_demand_sheets, sheet_data


def sheet_arrival() -> Column:
    return F.struct("pulled_on", "tab", "row_no")


class SheetImport:
    """The import of all pulls in ``cells``.

    ``seen`` (order_id) names orders that earlier imports stored; their rows
    are skipped.
    """

    def __init__(self, cells: DataFrame, mappings: DataFrame, blanks: DataFrame, rules: DataFrame,
                 seen: DataFrame | None = None):
        self.blanks = blanks
        self.mappings = mappings
        parsed = parse_demand_sheets(cells)
        self.resolution = resolve_pairs(parsed, mappings, blanks, rules, max_tier=3)
        kept_pulls = pull_fingerprints(cells).filter(~F.col("duplicate")).select(*GRID)
        self.data = sheet_data(cells).join(kept_pulls, GRID, "left_semi")
        rows = self.data.filter("kept")
        firsts = rows.groupBy("order_id").agg(F.min(sheet_arrival()).alias("_least"))
        rows = rows.join(firsts, "order_id").withColumn("fresh", F.col("_least") == sheet_arrival()).drop("_least")
        if seen is not None:
            old = seen.select("order_id").distinct().withColumn("_old", F.lit(True))
            rows = (rows.join(old, "order_id", "left")
                    .withColumn("fresh", F.col("fresh") & F.col("_old").isNull()).drop("_old"))
        self.rows = rows.join(self.resolution.select("product", "size", "blank_id", "tier"),
                              ["product", "size"], "left")

    @property
    def fresh(self) -> DataFrame:
        return self.rows.filter("fresh")

    def demand(self) -> DataFrame:
        return self.fresh.select("order_id", "product", "size", "status", "tab", "pulled_on", "blank_id")

    def learned_mappings(self) -> DataFrame:
        """Tier-2 matches saved as mappings, without brand."""
        learned = (self.fresh.filter(F.col("tier") == 2).select("product", "size", "blank_id").distinct()
                   .join(self.mappings.select("product", "size"), ["product", "size"], "left_anti"))
        return learned.select("product", "size", F.lit(None).cast("string").alias("brand"), "blank_id")

    def movements(self) -> DataFrame:
        matched = self.fresh.filter(F.col("blank_id").isNotNull())
        counted = running_sum(matched, ["blank_id"], ["pulled_on", "tab"], ["row_no"], F.lit(1), "taken")
        stock = self.blanks.select("blank_id", "current_stock")
        return counted.join(stock, "blank_id", "left").select(
            "order_id", "blank_id", F.lit("CSV_DEDUCTION").alias("movement_type"),
            F.lit(-1).cast("bigint").alias("quantity"),
            (F.col("current_stock") - F.col("taken")).cast("bigint").alias("balance_after"),
            F.lit("import_batch").alias("reference_type"),
            F.concat(F.lit("Order "), F.col("order_id")).alias("notes"),
            F.col("pulled_on").alias("movement_date"), "tab")

    def closing_stock(self) -> DataFrame:
        """All blanks, with stock reduced by one unit for each matched fresh row."""
        taken = (self.fresh.filter(F.col("blank_id").isNotNull())
                 .groupBy("blank_id").agg(F.count(F.lit(1)).alias("taken")))
        return (self.blanks.join(taken, "blank_id", "left")
                .withColumn("current_stock", F.col("current_stock") - F.coalesce("taken", F.lit(0))).drop("taken"))

    def summary(self) -> DataFrame:
        """One row per pull that records a batch, plus an ``ALL`` row per day."""
        per_pull_rows = self.data.groupBy(*GRID).agg(
            F.count(F.lit(1)).alias("order_count"), F.max("usable").alias("usable"))
        outcomes = self.rows.groupBy(*GRID).agg(
            F.count_if(F.col("fresh") & F.col("blank_id").isNotNull()).alias("deducted"),
            F.count_if(F.col("fresh") & F.col("blank_id").isNull()).alias("unmapped"),
            F.count_if(~F.col("fresh")).alias("skipped"))
        pulls = (per_pull_rows.filter("usable").join(outcomes, GRID, "left")
                 .select(*GRID,
                         F.concat(F.col("tab"), F.lit("_auto_"), F.date_format("pulled_on", "yyyy-MM-dd"))
                         .alias("file_name"),
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                           for c in ("order_count", "deducted", "unmapped", "skipped")]))
        daily = (pulls.groupBy("pulled_on")
                 .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("order_count", "deducted", "unmapped", "skipped")])
                 .select(F.lit("ALL").alias("tab"), "pulled_on", F.lit(None).cast("string").alias("file_name"),
                         "order_count", "deducted", "unmapped", "skipped"))
        return pulls.unionByName(daily)
