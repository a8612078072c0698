"""Monthly stock statements, stored by month and restated from the month that changed.

A movement only changes the stock after it. So each stored month keeps every
blank's closing stock, and a late movement (a file uploaded or a form post
landed after its month was closed) is worked in by starting from the closing
stock of the month before it. Earlier months are neither computed nor written.

Which month to start from is found by comparing each month's movements with a
mark kept when the month was stored, so late, corrected and withdrawn movements
all count, and running again on the same input writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomledger.functions.bucketed import BucketStore
from loomledger.functions.staging import staged
from loomledger.operators.movements import first_stock, posted_movements, with_balances

BLANK = ["blank_id", "blank_name", "size"]
SUMS = {"initial": "INITIAL", "adjusted": "MANUAL_ADJUSTMENT", "restocked": "RESTOCK", "deducted": "CSV_DEDUCTION"}
STATEMENT = ("month date, blank_id bigint, blank_name string, size string, opening_stock bigint, initial bigint, "
             "adjusted bigint, restocked bigint, deducted bigint, closing_stock bigint")


def _month() -> Column:
    return F.trunc(F.to_date("ord.at"), "month")


def _number(month: dt.date) -> int:
    return month.year * 12 + month.month - 1


def _first_day(number: int) -> dt.date:
    return dt.date(number // 12, number % 12 + 1, 1)


def _stock(column: str) -> Column:
    """A stock that may itself be NULL, told apart from no stock at all."""
    return F.struct(F.col(column).cast("bigint").alias("stock"))


def month_rows(moves: DataFrame, carried: DataFrame, last: dt.date) -> DataFrame:
    """The statement of each blank from its first month up to ``last``.

    ``moves`` are movements with their balances and the ``opening_stock`` of
    their blank. ``carried`` has the blanks that moved before, as
    ``blank_id, blank_name, size, month, opened``: the month to go on from and
    the stock it opens with. Months without a movement keep the stock.
    """
    sums = [F.sum(F.when(F.col("movement_type") == kind, F.col("quantity"))).cast("bigint").alias(name) for name, kind in SUMS.items()]
    moved = staged(moves.groupBy(*BLANK, _month().alias("month")).agg(
        *sums, F.max_by(_stock("balance_after"), "ord").alias("closed"), F.max(_stock("opening_stock")).alias("opened")), "moved-months")
    starts = (moved.select(*BLANK, "month", "opened").unionByName(carried).groupBy(*BLANK)
              .agg(F.min("month").alias("first"), F.max("opened").alias("opened")).where(F.col("first") <= F.lit(last)))
    months = (starts.withColumn("month", F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 1 MONTH"))))
              .withColumn("opened", F.when(F.col("month") == F.col("first"), F.col("opened"))).drop("first"))
    rows = moved.drop("opened").unionByName(months, allowMissingColumns=True).groupBy(*BLANK, "month").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in SUMS], F.max("closed").alias("closed"), F.max("opened").alias("opened"))
    earlier = Window.partitionBy(*BLANK).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce("opened", F.last(F.coalesce("closed", "opened"), ignorenulls=True).over(earlier))
    return rows.withColumn("opening", opening).select(
        "month", *BLANK, F.col("opening.stock").alias("opening_stock"), *SUMS,
        F.coalesce("closed", "opening")["stock"].alias("closing_stock"))


class _MonthStore(BucketStore):
    """A store whose buckets are calendar months."""

    def bucket(self) -> Column:
        return (F.year("month") * 12 + F.month("month") - 1).cast("int")


class StatementBook:
    """The stored statement under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = _MonthStore(spark, root, ["month"], {"statement": StructType.fromDDL(STATEMENT)})

    def rows(self) -> DataFrame:
        return self.store.read("statement")

    def _first_changed(self, marks: dict[str, str]) -> int | None:
        """The first month to write: its movements changed, or the statement now ends earlier or later."""
        stored = (self.store.version() or {"notes": {}})["notes"].get("marks", {})
        changed = [int(m) for m in marks.keys() | stored.keys() if marks.get(m) != stored.get(m)]
        if not changed:
            return None
        ends = [max(map(int, months)) + 1 for months in (marks, stored) if months]
        return min(changed + ends)

    def restate(self, events: DataFrame, blanks: DataFrame, files: DataFrame, tabs: DataFrame) -> list[dt.date]:
        """Bring the book up to date with all movements; returns the months written.

        The arguments are those of :func:`loomledger.operators.movements.timed_movements`.
        """
        stock = blanks.select(*BLANK, F.col("current_stock").alias("opening_stock"))
        catalog = stock.select("blank_id", F.struct(*stock.columns).alias("catalog"))
        posted = staged(posted_movements(events, blanks, files, tabs).join(catalog, "blank_id"), "posted-movements")
        created = staged(first_stock(events, blanks), "first-stock")
        content = lambda df: df.select(_month().alias("month"), F.xxhash64(F.struct(*sorted(df.columns)).cast("string")).alias("h"))
        marks = {str(_number(r.month)): f"{r.n}:{r.h}" for r in content(posted).unionByName(content(created)).groupBy("month").agg(
            F.count(F.lit(1)).alias("n"), F.bit_xor("h").alias("h")).collect()}
        since = self._first_changed(marks)
        if since is None:
            return []
        last = max(map(int, marks), default=since - 1)
        closed = self.store.read("statement", [since - 1])
        carried = closed.select(*BLANK, F.lit(_first_day(since)).alias("month"), _stock("closing_stock").alias("opened"))
        known = closed.where("blank_id IS NOT NULL").select("blank_id", _stock("closing_stock").alias("closed"))
        opening = stock.join(known, "blank_id", "left").select(*BLANK, F.when(
            F.col("closed").isNull(), F.col("opening_stock")).otherwise(F.col("closed.stock")).alias("opening_stock"))
        later = _month() >= F.lit(_first_day(since))
        moves = with_balances(posted.where(later).drop("catalog"), opening).unionByName(created.where(later))
        held = (self.store.version() or {"tables": {}})["tables"].get("statement", {})
        months = list(range(since, max([last, *map(int, held)]) + 1))
        self.store.commit({"statement": month_rows(moves, carried, _first_day(last))}, months, {"marks": marks})
        return [_first_day(m) for m in months]
