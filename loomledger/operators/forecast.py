"""Demand forecasts and stock cover per blank.

These formulas are this library's own; the planning fields they read (lead
time, safety buffer, minimum batch, reorder level) are stored by the catalog
but no upstream calculation defines them.

* Daily demand is matched, fresh demand units per blank and day (the order's
  date when given, else the upload's date), made dense with zeros from the
  blank's first demand day to the forecast day.
* The forecast is an exponentially weighted mean of the daily series,
  ``EWMA_T = sum_d a * (1 - a) ** (T - d) * x_d + (1 - a) ** (T - first + 1) * x_first``,
  computed as a grouped weighted sum -- no sequential loop over days.
* Burn rate is the mean daily deduction over a trailing window; days to
  stockout is stock over burn rate; the reorder point is burn rate times
  (lead time + safety buffer) unless the blank's reorder level overrides it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EWMA_ALPHA = 0.3
TRAILING_DAYS = 28
BURN_WINDOW_DAYS = 30


def daily_demand(fresh: DataFrame) -> DataFrame:
    """Units per (blank, day) of matched fresh demand rows."""
    day = F.coalesce(F.to_date("order_date"), F.to_date("uploaded_at"))
    return (fresh.filter(F.col("blank_id").isNotNull())
            .groupBy("blank_id", day.alias("day")).agg(F.count(F.lit(1)).cast("bigint").alias("units")))


def _dense(daily: DataFrame, as_of: Column) -> DataFrame:
    """Every day from each blank's first demand day to ``as_of``, zeros filled."""
    first = daily.groupBy("blank_id").agg(F.min("day").alias("first_day"))
    days = first.filter(F.col("first_day") <= as_of).select(
        "blank_id", "first_day", F.explode(F.sequence("first_day", as_of)).alias("day"))
    return (days.join(daily, ["blank_id", "day"], "left")
            .select("blank_id", "first_day", "day", F.coalesce("units", F.lit(0)).alias("units")))


def demand_forecast(fresh: DataFrame, as_of: dt.date | None = None, alpha: float = EWMA_ALPHA,
                    horizon_days: int = 7) -> DataFrame:
    """Per blank: recent mean, exponentially weighted daily demand and forecasts."""
    daily = daily_demand(fresh)
    end = F.lit(as_of) if as_of else daily.agg(F.max("day")).scalar()
    dense = _dense(daily, end)
    age = F.datediff(end, F.col("day"))
    decay = F.pow(F.lit(1.0 - alpha), age.cast("double"))
    is_first = F.col("day") == F.col("first_day")
    weight = F.when(is_first, decay).otherwise(F.lit(alpha) * decay)
    per_blank = dense.groupBy("blank_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("history_days"),
        F.sum("units").cast("bigint").alias("history_units"),
        F.sum(F.when(age < TRAILING_DAYS, F.col("units"))).alias("recent_units"),
        F.sum(weight * F.col("units")).alias("ewma_daily"),
        F.max(F.when(F.col("units") > 0, F.col("day"))).alias("last_demand_day"))
    recent_days = F.least(F.col("history_days"), F.lit(TRAILING_DAYS))
    return per_blank.select(
        "blank_id", "history_days", "history_units", "last_demand_day",
        (F.col("recent_units") / recent_days).alias("mean_daily_28d"),
        "ewma_daily",
        (F.col("ewma_daily") * horizon_days).alias(f"forecast_{horizon_days}d"),
        (F.col("ewma_daily") * TRAILING_DAYS).alias("forecast_28d"))


def days_to_stockout(blanks: DataFrame, deductions: DataFrame, closing: DataFrame,
                     as_of: dt.date | None = None, window_days: int = BURN_WINDOW_DAYS) -> DataFrame:
    """Burn rate, days of cover and reorder quantity per active blank.

    ``deductions`` has ``blank_id, movement_date`` (one row per unit);
    ``closing`` has ``blank_id, closing_stock``.
    """
    end = F.lit(as_of) if as_of else deductions.agg(F.max("movement_date")).scalar()
    recent = deductions.filter((F.col("movement_date") > F.date_sub(end, window_days))
                               & (F.col("movement_date") <= end))
    burn = recent.groupBy("blank_id").agg(F.count(F.lit(1)).alias("units_window"))
    b = (blanks.filter(F.col("is_active") == F.lit(True))
         .select("blank_id", "blank_name", "size", "lead_time_days", "safety_buffer_days", "min_batch_size",
                 "reorder_level")
         .join(closing.select("blank_id", F.col("closing_stock").alias("stock")), "blank_id", "left")
         .join(burn, "blank_id", "left"))
    rate = F.coalesce("units_window", F.lit(0)).cast("double") / F.lit(float(window_days))
    cover_days = F.coalesce("lead_time_days", F.lit(28)) + F.coalesce("safety_buffer_days", F.lit(7))
    point = F.coalesce(F.col("reorder_level").cast("double"), F.col("burn_rate") * cover_days)
    stock = F.coalesce("stock", F.lit(0))
    shortfall = F.ceil(F.col("reorder_point") - stock)
    staged = b.withColumn("burn_rate", rate).withColumn("reorder_point", point)
    return staged.select(
        "blank_id", "blank_name", "size", F.col("stock").alias("current_stock"),
        F.coalesce("units_window", F.lit(0)).cast("bigint").alias("units_window"), "burn_rate",
        F.when(stock <= 0, F.lit(0.0)).when(F.col("burn_rate") > 0, stock / F.col("burn_rate"))
        .alias("days_to_stockout"),
        "reorder_point",
        F.when(stock > F.col("reorder_point"), F.lit(0))
        .otherwise(F.greatest(F.coalesce("min_batch_size", F.lit(0)), shortfall)).cast("bigint").alias("reorder_qty"),
        F.when(stock <= 0, F.lit("out")).when(stock <= F.col("reorder_point"), F.lit("reorder"))
        .otherwise(F.lit("ok")).alias("status"))
