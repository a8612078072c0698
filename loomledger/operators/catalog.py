"""Blank catalog and mapping reports.

The blank catalog and the saved mappings are catalog-sized tables (their size
follows the product range, not the order volume), so the global rankings
below sort one catalog, not the demand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomledger.functions.text import contains_ignore_case

#: Standard sizes in display order; any other size sorts after them.
STANDARD_SIZES = ("XS", "S", "M", "L", "XL", "XXL")


def size_rank(size: Column) -> Column:
    rank = F.lit(len(STANDARD_SIZES))
    for i, s in reversed(list(enumerate(STANDARD_SIZES))):
        rank = F.when(size == s, F.lit(i)).otherwise(rank)
    return rank


def active(blanks: DataFrame) -> DataFrame:
    return blanks.filter(F.col("is_active") == F.lit(True))


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def mapping_counts(mappings: DataFrame) -> DataFrame:
    return mappings.groupBy("blank_id").agg(F.count(F.lit(1)).alias("sku_count"))


def filter_blanks(blanks: DataFrame, garment_type: str | None = None, color: str | None = None) -> DataFrame:
    """Active blanks with optional exact type and colour, ranked by name, size, id."""
    cond = F.col("is_active") == F.lit(True)
    if garment_type:
        cond = cond & (F.col("garment_type") == garment_type)
    if color:
        cond = cond & (F.col("color") == color)
    w = Window.orderBy("blank_name", "size", "blank_id")
    return blanks.filter(cond).select(
        "blank_id", F.row_number().over(w).cast("bigint").alias("rank"),
        "blank_name", "garment_type", "color", "size", "current_stock")


def stock_band(stock: Column) -> Column:
    return F.when(stock > 10, F.lit("high")).when(stock > 0, F.lit("low")).otherwise(F.lit("none"))


def blank_catalog(blanks: DataFrame, mappings: DataFrame) -> DataFrame:
    """Active blanks with mapping counts and stock band, in type, colour and size order."""
    joined = active(blanks).join(mapping_counts(mappings), "blank_id", "left")
    w = Window.orderBy(F.col("garment_type").asc_nulls_last(), F.col("color").asc_nulls_last(),
                       size_rank(F.col("size")), F.col("blank_id"))
    return joined.select(
        "blank_id", F.row_number().over(w).cast("bigint").alias("rank"),
        "blank_name", "garment_type", "color", "size", "current_stock",
        F.coalesce("sku_count", F.lit(0)).cast("bigint").alias("sku_count"),
        stock_band(F.col("current_stock")).alias("band"))


def inventory_summary(blanks: DataFrame) -> DataFrame:
    """SKUs, types, colours, units and SKUs in and out of stock over active blanks."""
    stock = F.col("current_stock")
    agg = active(blanks).agg(
        F.count(F.lit(1)).alias("total_skus"),
        F.count_distinct("garment_type").alias("total_types"),
        F.count_distinct("color").alias("total_colors"),
        F.sum(stock).alias("total_stock"),
        F.count_if(stock > 0).alias("in_stock_skus"),
        F.count_if(stock == 0).alias("out_of_stock_skus"),
        F.count_distinct(F.when(stock > 0, F.col("garment_type"))).alias("types_in_stock"))
    return agg.select(*[F.col(c).cast("bigint") for c in agg.columns])


def stock_by_type(blanks: DataFrame) -> DataFrame:
    """Active stock per garment type with colours, SKUs and percent of the largest type."""
    per_type = (active(blanks).groupBy("garment_type")
                .agg(F.sum("current_stock").cast("bigint").alias("total_stock"),
                     F.count_distinct("color").cast("bigint").alias("colors"),
                     F.count(F.lit(1)).cast("bigint").alias("skus")))
    # One row per type: the window sees only the aggregated types.
    largest = F.max("total_stock").over(Window.partitionBy())
    pct = F.when(largest.isNotNull() & (largest > 0) & F.col("total_stock").isNotNull(),
                 F.col("total_stock").cast("double") * 100.0 / largest.cast("double")).otherwise(F.lit(0.0))
    return per_type.select("garment_type", "total_stock", "colors", "skus", pct.alias("pct_of_max"))


def stock_matrix(blanks: DataFrame, mappings: DataFrame, garment_type: str | None = None,
                 stock_filter: str | None = "in_stock") -> DataFrame:
    """Type × colour grid of active stock with one cell per standard size and totals.

    Type totals are taken over all colours before the stock filter, which keeps
    colours whose total is positive (``in_stock``) or zero (``out_of_stock``).
    """
    type_label = F.when(_missing(F.col("garment_type")), F.lit("Uncategorized")).otherwise(F.col("garment_type"))
    color_label = F.when(_missing(F.col("color")), F.lit("Unknown")).otherwise(F.col("color"))
    rows = (active(blanks).join(mapping_counts(mappings), "blank_id", "left")
            .select(type_label.alias("garment_type"), color_label.alias("color"), "size", "blank_id",
                    F.coalesce("current_stock", F.lit(0)).cast("bigint").alias("stock"),
                    F.coalesce("sku_count", F.lit(0)).cast("bigint").alias("sku_count")))
    cell = F.struct("stock", "blank_id", "sku_count")
    cells = [F.max_by(F.when(F.col("size") == s, cell), F.when(F.col("size") == s, F.col("blank_id")))
             .alias(s.lower()) for s in STANDARD_SIZES]
    grid = (rows.groupBy("garment_type", "color")
            .agg(*cells, F.sum("stock").cast("bigint").alias("color_total")))
    types = (rows.groupBy("garment_type")
             .agg(F.sum("stock").cast("bigint").alias("type_total_stock"),
                  F.count(F.lit(1)).cast("bigint").alias("type_total_skus")))
    out = grid.join(types, "garment_type")
    if garment_type:
        out = out.filter(F.col("garment_type") == garment_type)
    if stock_filter == "in_stock":
        out = out.filter(F.col("color_total") > 0)
    elif stock_filter == "out_of_stock":
        out = out.filter(F.col("color_total") == 0)
    return out.select("garment_type", "color", *[s.lower() for s in STANDARD_SIZES],
                      "color_total", "type_total_stock", "type_total_skus")


def mappings_with_blanks(mappings: DataFrame, blanks: DataFrame) -> DataFrame:
    b = blanks.select("blank_id", "blank_name", F.col("size").alias("blank_size"), "garment_type", "color")
    return mappings.select("product", "brand", "size", "blank_id").join(b, "blank_id")


def mapping_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in ("garment_type", "color", "product", "size")]


def search_mappings(mappings: DataFrame, blanks: DataFrame, q: str | None = None,
                    garment_type: str | None = None) -> DataFrame:
    """Mappings with their blank, matched by text over product, blank name and type."""
    rows = mappings_with_blanks(mappings, blanks)
    if q:
        hit = F.lit(False)
        for c in ("product", "blank_name", "garment_type"):
            hit = hit | F.coalesce(contains_ignore_case(c, q), F.lit(False))
        rows = rows.filter(hit)
    if garment_type:
        rows = rows.filter(F.col("garment_type") == garment_type)
    return rows.select("product", "brand", "size", "blank_id", "blank_name", "blank_size",
                       "garment_type", "color").orderBy(*mapping_order())


def mapping_stats(mappings: DataFrame, blanks: DataFrame) -> DataFrame:
    rows = mappings_with_blanks(mappings, blanks)
    agg = rows.agg(F.count(F.lit(1)).alias("total"), F.count_distinct("product").alias("unique_products"),
                   F.count_distinct("garment_type").alias("mapped_types"))
    return agg.select(*[F.col(c).cast("bigint") for c in agg.columns])


def display_name(blank_name: Column) -> Column:
    """The blank name without its last ``' - '`` suffix."""
    return F.regexp_replace(blank_name, r"(?s)^(.*) - .*$", "$1")


def mapping_groups(mappings: DataFrame, blanks: DataFrame, q: str | None = None,
                   garment_type: str | None = None) -> DataFrame:
    """Mappings grouped by the blank's type and colour, with each product's sizes."""
    rows = search_mappings(mappings, blanks, q, garment_type)
    type_part = F.when(_missing(F.col("garment_type")), F.lit("Unknown")).otherwise(F.col("garment_type"))
    color_part = F.when(_missing(F.col("color")), F.lit("Unknown")).otherwise(F.col("color"))
    # Sort key of a row in list order: type and colour with NULLs last, product, size.
    order = F.struct(F.col("garment_type").isNull().alias("g0"), F.col("garment_type").alias("g1"),
                     F.col("color").isNull().alias("c0"), F.col("color").alias("c1"),
                     F.col("product").alias("p"), F.col("size").alias("s"))
    keyed = rows.select(F.concat(type_part, F.lit(" - "), color_part).alias("group_key"),
                        "product", "size", "blank_name", order.alias("o"))
    per_product = (keyed.groupBy("group_key", "product")
                   .agg(F.transform(F.sort_array(F.collect_list(F.struct("o", "size"))), lambda x: x["size"])
                        .alias("sizes"),
                        F.min_by("blank_name", "o").alias("first_name"), F.min("o").alias("first_o"),
                        F.count(F.lit(1)).alias("n")))
    groups = (per_product.groupBy("group_key")
              .agg(F.min_by("first_name", "first_o").alias("blank_name"),
                   F.sum("n").cast("bigint").alias("mapping_count"),
                   F.sort_array(F.collect_list(F.struct("product", "sizes"))).alias("products")))
    sizes = keyed.groupBy("group_key").agg(F.count_distinct("size").cast("bigint").alias("size_count"))
    return groups.join(sizes, "group_key").select(
        "group_key", display_name(F.col("blank_name")).alias("blank_name"), "mapping_count", "size_count",
        "products")


def facet_values(orders: DataFrame, blanks: DataFrame, mappings: DataFrame) -> DataFrame:
    """Filter choices: stores with orders, active types and colours, mapped types."""
    stores = orders.select(F.lit("store").alias("facet"), F.col("store_prefix").alias("value"))
    act = active(blanks)
    types = act.select(F.lit("garment_type").alias("facet"), F.col("garment_type").alias("value"))
    colors = act.select(F.lit("color").alias("facet"), F.col("color").alias("value"))
    mapped = (blanks.join(mappings.select("blank_id").distinct(), "blank_id", "left_semi")
              .select(F.lit("mapped_type").alias("facet"), F.col("garment_type").alias("value")))
    return (stores.unionByName(types).unionByName(colors).unionByName(mapped)
            .filter(F.col("value").isNotNull()).distinct())
