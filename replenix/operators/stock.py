"""Stock positions: reported stock, in-transit orders and recent depletion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenix.functions import norm_key, unreadable_date
from replenix.policy import Policy


def readable_stock(stock: DataFrame) -> DataFrame:
    """Stock rows whose date is NULL or reads as year-month-day, with
    normalised distributor, SKU and tag."""
    return (
        stock.where(~unreadable_date("date"))
        .select(norm_key("distributor").alias("distributor"), norm_key("prod_id").alias("sku"),
                norm_key("tagging").alias("tag"), "date", "stock")
    )


def tagged_stock_position(stock: DataFrame) -> DataFrame:
    """On-hand and in-transit from the stock report's own tags; the total sums
    every tag (damaged, expired and quarantined stock included)."""
    return (
        readable_stock(stock)
        .groupBy("distributor", "sku")
        .agg(F.coalesce(F.sum(F.when(F.col("tag") == "CURRENT STOCK", F.col("stock"))), F.lit(0.0))
             .alias("current_stock_qty"),
             F.coalesce(F.sum(F.when(F.col("tag") == "IN TRANSIT", F.col("stock"))), F.lit(0.0))
             .alias("in_transit_stock_qty"),
             F.coalesce(F.sum("stock"), F.lit(0.0)).alias("total_stock"))
    )


def stock_position(stock: DataFrame, in_transit: DataFrame) -> DataFrame:
    """On-hand from CURRENT STOCK rows (all snapshot dates) plus in-transit
    from the order feed; the stock report's own IN TRANSIT rows are ignored.

    Both sources are stacked and aggregated once, which is the outer join of
    the two without a second shuffle.
    """
    on_hand = (
        readable_stock(stock).where(F.col("tag") == "CURRENT STOCK")
        .select("distributor", "sku", F.col("stock").alias("_on"), F.lit(None).cast("double").alias("_it"))
    )
    transit = in_transit.select(F.col("distributor_name").alias("distributor"), "sku",
                                F.lit(None).cast("double").alias("_on"), F.col("in_transit_qty").alias("_it"))
    return (
        on_hand.unionByName(transit)
        .groupBy("distributor", "sku")
        .agg(F.coalesce(F.sum("_on"), F.lit(0.0)).alias("current_stock_qty"),
             F.coalesce(F.sum("_it"), F.lit(0.0)).alias("in_transit_stock_qty"))
        .withColumn("total_stock", F.col("current_stock_qty") + F.col("in_transit_stock_qty"))
    )


def sales_since_snapshot(sales: DataFrame, stock_dates: DataFrame, policy: Policy) -> DataFrame:
    """Launch-brand sell-through after each distributor's stock date, up to
    as_of, per normalised distributor and SKU.

    Sales are summed by distributor, SKU and day before the stock dates are
    joined, so a large branch's rows are combined where they are read and its
    sums are spread over all tasks. Days up to the oldest stock date are left
    out before that.
    """
    oldest = stock_dates.agg(F.min("current_stock_date")).scalar()
    daily = (
        sales.where((norm_key("brand") == policy.launch_brand) & (F.col("calendar_date") <= F.lit(policy.as_of))
                    & (F.col("calendar_date") > oldest))
        .groupBy(norm_key("distributor_name").alias("distributor"), norm_key("product_id").alias("sku"),
                 "calendar_date")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return (
        daily.join(stock_dates, "distributor")
        .where(F.col("calendar_date") > F.col("current_stock_date"))
        .groupBy("distributor", "sku")
        .agg(F.sum("quantity").alias("st_since_stock_date"))
    )
