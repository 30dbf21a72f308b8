"""Demand: monthly sell-through and the demand bases derived from it.

Every aggregate here groups the sell-through fact by (distributor, SKU[,
month]); Spark aggregates partially on the map side, so the one branch holding
a large share of the rows is reduced to a few thousand partial sums per task
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenix.functions import month_start, norm_key, safe_div


def remap_distributors(sales: DataFrame, successors: tuple[tuple[str, str], ...]) -> DataFrame:
    """Normalise keys and credit a predecessor branch's sales to its successor.

    One hop only: a name that was replaced is not looked up again.
    """
    name = norm_key("distributor_name")
    remapped = name
    if successors:
        expr = None
        for old, new in successors:
            expr = (F.when(name == F.lit(old), F.lit(new)) if expr is None
                    else expr.when(name == F.lit(old), F.lit(new)))
        remapped = expr.otherwise(name)
    return sales.select(remapped.alias("distributor_name"), norm_key("product_id").alias("sku"),
                        "brand", "calendar_date", "quantity")


def in_window(window: tuple[date, date], c: str = "calendar_date"):
    lo, hi = window
    return F.col(c).between(F.lit(lo), F.lit(hi))


def monthly_sell_through(sales: DataFrame, window: tuple[date, date]) -> DataFrame:
    """Net quantity per distributor, SKU and month within `window` (both ends
    inclusive). `sales` has normalised keys. NULL when every quantity is NULL."""
    return (
        sales.where(in_window(window))
        .groupBy("distributor_name", "sku", month_start("calendar_date").alias("month"))
        .agg(F.sum("quantity").alias("monthly_qty"))
    )


def active_month_average(monthly: DataFrame) -> DataFrame:
    """Total over the window and its average over active months (months with a
    non-zero net, negative ones included); 0 when no month is active."""
    return (
        monthly.groupBy("distributor_name", "sku")
        .agg(F.coalesce(F.sum("monthly_qty"), F.lit(0.0)).alias("total_qty"),
             F.count(F.when(F.col("monthly_qty") != 0, True)).alias("active_months"))
        .withColumn("avg_am_qty", F.coalesce(safe_div(F.col("total_qty"), F.col("active_months")), F.lit(0.0)))
    )


def calendar_month_average(monthly: DataFrame, n_months: int = 3) -> DataFrame:
    """Total over the window divided by the window's length in months,
    however many were active."""
    return (
        monthly.groupBy("distributor_name", "sku")
        .agg(F.coalesce(F.sum("monthly_qty"), F.lit(0.0)).alias("total_qty"))
        .withColumn("last_month_qty", F.col("total_qty") / F.lit(float(n_months)))
    )


def peak_month_demand(sales: DataFrame, recent: tuple[date, date], prior: tuple[date, date]) -> DataFrame:
    """Largest monthly net per pair in the recent and in the prior window.

    One scan and one shuffle: months of both windows are aggregated together,
    then a second, small aggregation picks each window's peak.
    """
    months = (
        sales.where(in_window(recent) | in_window(prior))
        .groupBy("distributor_name", "sku", month_start("calendar_date").alias("month"))
        .agg(F.sum("quantity").alias("monthly_qty"))
    )
    is_recent = F.col("month").between(F.lit(recent[0]), F.lit(recent[1]))
    return (
        months.groupBy("distributor_name", "sku")
        .agg(F.max(F.when(is_recent, F.col("monthly_qty"))).alias("recent_peak"),
             F.max(F.when(~is_recent, F.col("monthly_qty"))).alias("prior_peak"))
    )


def peak_with_fallback(peaks: DataFrame, floor_zero: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Recent peak, or the prior peak when the recent one is NULL or 0; further
    columns in `keep` stay."""
    pick = F.when(F.col("recent_peak").isNull() | (F.col("recent_peak") == 0), F.col("prior_peak")) \
        .otherwise(F.col("recent_peak"))
    if floor_zero:
        pick = F.when(pick < 0, F.lit(0.0)).otherwise(pick)
    return peaks.select("distributor_name", "sku", *keep, pick.alias("last_month_qty"))


def regional_bases(sales: DataFrame, recent: tuple[date, date], prior: tuple[date, date]) -> DataFrame:
    """active_month_average() of the recent window and peak_with_fallback() of
    both windows, per pair, from one aggregation of sales by month."""
    months = monthly_sell_through(sales, (prior[0], recent[1]))
    net = F.col("monthly_qty")
    recent_net, prior_net = (F.when(in_window(w, "month"), net) for w in (recent, prior))
    both = months.groupBy("distributor_name", "sku").agg(
        F.coalesce(F.sum(recent_net), F.lit(0.0)).alias("total_qty"),
        F.count(F.when(recent_net != 0, True)).alias("active_months"),
        F.max(recent_net).alias("recent_peak"), F.max(prior_net).alias("prior_peak"))
    average = F.coalesce(safe_div(F.col("total_qty"), F.col("active_months")), F.lit(0.0))
    return peak_with_fallback(both.withColumn("avg_am_qty", average), keep=("avg_am_qty",))


def weekly(monthly_qty) -> F.Column:
    """Weekly quantity from a monthly one: m / 30 * 7."""
    return monthly_qty / F.lit(30.0) * F.lit(7.0)
