"""New-product launch quotas: demand shares, splits and remaining quota.

Quotas are per region and SKU; the windows here are partitioned by region (or
region and SKU), so each holds one region's distributors, never the whole
table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenix.functions import in_month, norm_key, round6, safe_div, strict_greatest


def contribution_share(grid_demand: DataFrame, launch_brand: str) -> DataFrame:
    """Each distributor's share of its region's demand `m` for the brands whose
    name contains `launch_brand`. `grid_demand` has region, distributor, brand
    and `m` (NULL counted as 0)."""
    region = Window.partitionBy("region")
    return (
        grid_demand.where(F.upper(F.col("brand")).contains(launch_brand))
        .groupBy(norm_key("region").alias("region"), norm_key("distributor").alias("distributor"))
        .agg(F.sum(F.coalesce(F.col("m"), F.lit(0.0))).alias("contrib_qty"))
        .withColumn("total_contrib", F.sum("contrib_qty").over(region))
        .withColumn("contrib_ratio", safe_div(F.col("contrib_qty"), F.col("total_contrib")))
    )


def split_launch_quota(quota: DataFrame, shares: DataFrame, month: date) -> DataFrame:
    """round(quota x share) per distributor; the parts need not add up."""
    q = (
        quota.where(in_month(F.col("calendar_date"), month))
        .groupBy(norm_key("region").alias("region"), norm_key("sku").alias("sku"))
        .agg(F.sum("allocation").alias("allocation"))
    )
    return (
        q.join(shares.select("region", "distributor", "contrib_ratio"), "region")
        .withColumn("allocation_per_dist", round6(F.col("allocation") * F.col("contrib_ratio")))
        .select("region", "sku", "distributor", "allocation", "contrib_ratio", "allocation_per_dist")
    )


def launch_orders(po_tracking_mtd: DataFrame, excluded_skus: tuple[str, ...], release: date | None) -> DataFrame:
    """Month-to-date ordered quantity per region, distributor and SKU, without
    the orders of `excluded_skus` placed before `release` (or undated)."""
    df = po_tracking_mtd
    if excluded_skus and release is not None:
        early = F.col("order_date").isNull() | (F.col("order_date") < F.lit(release))
        df = df.where(~(norm_key("sku").isin(*excluded_skus) & early))
    return (
        df.groupBy(norm_key("region").alias("region"), norm_key("distributor_name").alias("distributor_name"),
                   norm_key("sku").alias("sku"))
        .agg(F.coalesce(F.sum("order_qty"), F.lit(0.0)).alias("order_qty"))
    )


def rebalance_quota(split: DataFrame, orders: DataFrame) -> DataFrame:
    """Open quota per distributor with over-ordering charged pro rata to the
    region's other distributors of the same SKU."""
    ordered = (
        orders.groupBy(F.col("distributor_name").alias("distributor"), "sku")
        .agg(F.sum("order_qty").alias("_ordered"))
    )
    rs = Window.partitionBy("region", "sku")
    r = F.col("allocation_per_dist") - F.coalesce(F.col("_ordered"), F.lit(0.0))
    plus = strict_greatest(r, F.lit(0.0))
    minus = strict_greatest(-r, F.lit(0.0))
    left = F.col("_P") - F.col("_M")
    return (
        split.join(ordered, ["distributor", "sku"], "left")
        .withColumns({"_plus": plus, "_minus": minus})
        .withColumns({"_P": F.sum("_plus").over(rs), "_M": F.sum("_minus").over(rs)})
        .withColumn("remaining_allocation_qty_region", strict_greatest(left, F.lit(0.0)))
        .withColumn("remaining_allocation_qty",
                    F.when(F.col("_P") < F.col("_M"), F.lit(0.0))
                    .when(F.col("_plus") > 0, F.col("_plus") * left / F.col("_P"))
                    .otherwise(F.lit(0.0)))
        .select("region", "sku", "distributor", "remaining_allocation_qty", "remaining_allocation_qty_region")
    )


def remaining_quota(split: DataFrame, po_tracking_mtd: DataFrame) -> DataFrame:
    """Open quota per distributor and per region, each floored at 0."""
    by_dist = (
        po_tracking_mtd.groupBy(norm_key("distributor_name").alias("distributor"), norm_key("sku").alias("sku"))
        .agg(F.sum("order_qty").alias("_od"))
    )
    by_region = (
        po_tracking_mtd.groupBy(norm_key("region").alias("region"), norm_key("sku").alias("sku"))
        .agg(F.sum("order_qty").alias("_or"))
    )
    return (
        split.join(by_dist, ["distributor", "sku"], "left")
        .join(by_region, ["region", "sku"], "left")
        .withColumn("remaining_allocation_qty",
                    strict_greatest(F.col("allocation_per_dist") - F.coalesce(F.col("_od"), F.lit(0.0)), F.lit(0.0)))
        .withColumn("remaining_allocation_qty_region",
                    strict_greatest(F.col("allocation") - F.coalesce(F.col("_or"), F.lit(0.0)), F.lit(0.0)))
        .select("region", "sku", "distributor", "allocation_per_dist", "remaining_allocation_qty",
                "remaining_allocation_qty_region")
    )
