"""Constraint checks on the catalog, mapping and demand tables.

One row per violation: NOT NULL, uniqueness (one row per repeated key value),
foreign keys to the blank catalog and text lengths over the column limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Column length limits in characters, by table.
LENGTH_LIMITS = {
    "blanks": {"blank_name": 200, "garment_type": 100, "color": 50, "size": 20},
    "sku_mappings": {"product": 300, "brand": 100, "size": 20},
    "demand": {"order_id": 50, "inventory_id": 50, "product": 300, "brand": 100, "size": 20, "status": 50},
}
NOT_NULL = {"blanks": ["blank_name", "size"], "sku_mappings": ["product", "size", "blank_id"],
            "demand": ["product"]}
UNIQUE = {"blanks": ["blank_name", "size"], "sku_mappings": ["product", "size"], "demand": ["order_id"]}
ROW_KEY = {"blanks": ["blank_id"], "sku_mappings": ["product", "size"], "demand": ["order_id"]}


def _row_key(cols: list[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _violation(rule: str, column: str):
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def _row_checks(df: DataFrame, name: str, known: DataFrame | None) -> DataFrame:
    """Not-null, length and foreign-key violations of every row, in one scan of the table."""
    checks = [(F.col(c).isNull(), _violation("not_null", c)) for c in NOT_NULL[name]]
    checks += [(F.char_length(c) > limit, _violation("length", c)) for c, limit in LENGTH_LIMITS[name].items()]
    rows = df
    if known is not None:
        rows = df.join(known.withColumn("_known", F.lit(True)), "blank_id", "left")
        checks.append((F.col("blank_id").isNotNull() & F.col("_known").isNull(), _violation("foreign_key", "blank_id")))
    found = F.filter(F.array(*[F.when(cond, v) for cond, v in checks]), lambda v: v.isNotNull())
    return (rows.select(_row_key(ROW_KEY[name]).alias("row_key"), F.explode(found).alias("v"))
            .select(F.lit(name).alias("table_name"), "v.rule", "v.column_name", "row_key"))


def _unique_checks(df: DataFrame, name: str) -> DataFrame:
    """One row per key value held by more than one row (rows with a NULL key part never clash)."""
    ucols = UNIQUE[name]
    complete = F.lit(True)
    for c in ucols:
        complete = complete & F.col(c).isNotNull()
    repeated = df.filter(complete).groupBy(*ucols).count().filter(F.col("count") > 1)
    return repeated.select(F.lit(name).alias("table_name"), F.lit("unique").alias("rule"),
                           F.lit(",".join(ucols)).alias("column_name"), _row_key(ucols).alias("row_key"))


def validate_tables(blanks: DataFrame, mappings: DataFrame, demand: DataFrame) -> DataFrame:
    """Every violation of the declared constraints across the three tables."""
    known = blanks.select("blank_id").distinct()
    tables = {"blanks": (blanks, None), "sku_mappings": (mappings, known), "demand": (demand, known)}
    out = None
    for name, (df, ref) in tables.items():
        part = _row_checks(df, name, ref).unionByName(_unique_checks(df, name))
        out = part if out is None else out.unionByName(part)
    return out
