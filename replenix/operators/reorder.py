"""Safety stock and reorder points from how much weekly sales vary."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenix.functions import ceil6

# Standard normal quantile of the share of lead times without a stock-out (95 %).
SERVICE_FACTOR = 1.645


def full_weeks_before(as_of: date, weeks: int) -> tuple[date, date]:
    """First and last day of the last `weeks` weeks, Monday to Sunday, that
    ended before `as_of`."""
    monday = as_of - timedelta(days=as_of.weekday())
    return monday - timedelta(weeks=weeks), monday - timedelta(days=1)


def week_in(window: tuple[date, date]) -> Column:
    """Monday of calendar_date's week, NULL outside `window`."""
    day = F.col("calendar_date")
    return F.when(day.between(F.lit(window[0]), F.lit(window[1])), F.trunc(day, "week"))


def weekly_variation(counts: DataFrame, weeks: int) -> DataFrame:
    """Mean and sample standard deviation of a pair's weekly net sales over
    `weeks` weeks, from rows of (distributor_name, sku, period, quantity, n).

    Most weeks of most pairs have no row. They count as 0 without being made:
    they add nothing to the sum and the sum of squares, only to the number of
    weeks. Quantities are halves or whole, so both sums are exact and constant
    sales vary by exactly 0.
    """
    total, squares, k = F.col("_sum"), F.col("_squares"), F.lit(float(weeks))
    return (
        counts.groupBy("distributor_name", "sku", "period").agg(F.sum(F.col("quantity") * F.col("n")).alias("_net"))
        .groupBy("distributor_name", "sku")
        .agg(F.sum("_net").alias("_sum"), F.sum(F.col("_net") * F.col("_net")).alias("_squares"))
        .select("distributor_name", "sku", (total / k).alias("mean_weekly_qty"),
                F.sqrt(F.greatest(k * squares - total * total, F.lit(0.0)) / (k * (k - 1))).alias("sd_weekly_qty"))
    )


def reorder_points(frame: DataFrame, variation: DataFrame, service_factor: float = SERVICE_FACTOR) -> DataFrame:
    """Add weekly variation, safety stock, reorder point and `order_now` to a
    frame with keys `_dk` and `_sk`, `lead_time_week` and `total_stock`.

    An order must cover the lead time and the week until the next one. Pairs
    without sales have reorder point 0.
    """
    v = variation.select(F.col("distributor_name").alias("_dk"), F.col("sku").alias("_sk"),
                         F.col("mean_weekly_qty").alias("_m"), F.col("sd_weekly_qty").alias("_s"))
    weeks = F.greatest(F.col("lead_time_week") + F.lit(1.0), F.lit(0.0))
    return (
        frame.join(v, ["_dk", "_sk"], "left")
        .withColumns({"mean_weekly_qty": F.coalesce("_m", F.lit(0.0)), "sd_weekly_qty": F.coalesce("_s", F.lit(0.0))})
        .withColumn("safety_stock", F.lit(service_factor) * F.col("sd_weekly_qty") * F.sqrt(weeks))
        .withColumn("reorder_point", F.greatest(ceil6(F.col("mean_weekly_qty") * weeks + F.col("safety_stock")),
                                                F.lit(0.0)))
        .withColumn("order_now", F.col("total_stock") < F.col("reorder_point"))
        .drop("_m", "_s")
    )
