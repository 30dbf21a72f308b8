"""Sell-in targets and month-to-date purchase-order value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenix.functions import in_month, norm_key, strict_greatest
from replenix.operators.grid import small_dim
from replenix.policy import Policy


def unpivot_targets(targets: DataFrame, subject: str, target_columns) -> DataFrame:
    """Target rows of one subject as (distributor, calendar_date, brand, value),
    one row per brand column."""
    stack = F.explode(F.array(*[F.struct(F.lit(b).alias("brand"), F.col(c).alias("value"))
                                for b, c in target_columns]))
    return (
        targets.where(norm_key("type_subject") == subject)
        .select(norm_key("distributor").alias("distributor"), "calendar_date", stack.alias("_t"))
        .select("distributor", "calendar_date", F.col("_t.brand").alias("brand"), F.col("_t.value").alias("value"))
    )


def brand_targets(grid_groups: DataFrame, targets: DataFrame, policy: Policy) -> DataFrame:
    """The target month's SELL IN target per (distributor_code, brand) of the
    grid. `grid_groups` has distributor_code, brand (normalised) and `_dk`."""
    month = policy.target_month
    t = (
        unpivot_targets(targets.where(in_month(F.col("calendar_date"), month)), "SELL IN", policy.target_columns)
        .groupBy(F.col("distributor").alias("_dk"), "brand")
        .agg(F.sum("value").alias("target_si"))
    )
    return grid_groups.join(t, ["_dk", "brand"], "left")


def po_value_mtd(po_tracking_mtd: DataFrame, products: DataFrame) -> DataFrame:
    """Σ order_qty × distributor price per normalised distributor and PO brand."""
    price = products.select(norm_key("sku").alias("_sk"), "price_for_distri")
    return (
        po_tracking_mtd.withColumn("_sk", norm_key("sku"))
        .join(small_dim(price), "_sk", "left")
        .groupBy(norm_key("distributor_name").alias("distributor_name"), norm_key("brand").alias("brand"))
        .agg(F.sum(F.coalesce(F.col("order_qty"), F.lit(0.0)) * F.coalesce(F.col("price_for_distri"), F.lit(0.0)))
             .alias("order_val"))
    )


def target_remaining(targets_by_group: DataFrame, po_value: DataFrame) -> DataFrame:
    """Open target: max(target - PO value, 0); no POs count 0, no target stays NULL."""
    pv = po_value.select(F.col("distributor_name").alias("_dk"), "brand", "order_val")
    return (
        targets_by_group.join(pv, ["_dk", "brand"], "left")
        .withColumn("order_val", F.coalesce(F.col("order_val"), F.lit(0.0)))
        .withColumn("target_remaining", strict_greatest(F.col("target_si") - F.col("order_val"), F.lit(0.0)))
    )
