"""Orders in transit: snapshot dates, feed rules, stacking and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenix.functions import (base_customer_order_no, effective_qty, in_month, norm_key, parse_ymd,
                                utc_date)
from replenix.policy import Policy
from replenix.sources import FEED_COLUMNS

DIRECT_PURCHASE = "GT DIRECT PURCHASE"


def current_stock_rows(stock: DataFrame) -> DataFrame:
    """CURRENT STOCK rows (tag in any case or padding) with a readable date."""
    return stock.where(norm_key("tagging") == "CURRENT STOCK") \
        .withColumn("_date", parse_ymd("date"))


def latest_stock_date(stock: DataFrame) -> DataFrame:
    """Latest readable CURRENT STOCK date per normalised distributor."""
    return (
        current_stock_rows(stock).where(F.col("_date").isNotNull())
        .groupBy(norm_key("distributor").alias("distributor"))
        .agg(F.max("_date").alias("current_stock_date"))
    )


def national_stock_date(stock_dates: DataFrame) -> DataFrame:
    """One row: the latest stock date of any distributor."""
    return stock_dates.agg(F.max("current_stock_date").alias("national_stock_date"))


def with_effective_qty(feed: DataFrame) -> DataFrame:
    return feed.withColumn("in_transit_qty", effective_qty())


def is_direct(c: str = "sales_order_type"):
    return norm_key(c) == DIRECT_PURCHASE


def _with_stock_date(feed: DataFrame, stock_dates: DataFrame) -> DataFrame:
    sd = stock_dates.select(F.col("distributor").alias("_dk"), F.col("current_stock_date"))
    return feed.withColumn("_dk", norm_key("distributor_name")).join(sd, "_dk", "left").drop("_dk")


def open_order_lines(feeds: list[tuple[DataFrame, str, int, str]], stock_dates: DataFrame,
                     policy: Policy) -> DataFrame:
    """Direct-purchase feed rows not yet reflected in the stock snapshot.

    Priority 1 (the in-transit view) keeps every direct line with no stock
    date. The others join the distributor's stock date: "fresh" lines were
    signed off on or after it (never true without a date). Feeds 3-5 also need
    an order date in the previous month, and feed 5 lets unsigned lines pass.
    Feed-specific columns are dropped and the feeds stacked by name.
    """
    prev = policy.previous_month
    parts = []
    for df, tag, prio, _name in feeds:
        df = df.where(is_direct()).select(*FEED_COLUMNS)
        if prio == 1:
            df = df.withColumn("current_stock_date", F.lit(None).cast("date"))
        else:
            df = _with_stock_date(df, stock_dates)
            fresh = F.coalesce(utc_date("sign_off_time") >= F.col("current_stock_date"), F.lit(False))
            if prio == 5:
                keep = F.col("sign_off_time").isNull() | fresh
            else:
                keep = fresh
            if prio >= 3:
                keep = keep & in_month(F.col("order_date"), prev)
            df = df.where(keep)
        parts.append(
            with_effective_qty(df)
            .withColumn("source_table", F.lit(tag))
            .withColumn("source_priority", F.lit(prio).cast("bigint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stacked_order_feeds(feeds: list[tuple[DataFrame, str, int, str]]) -> DataFrame:
    """All feed rows with the thirteen common columns, tagged by feed."""
    parts = [df.select(*FEED_COLUMNS, F.lit(tag).alias("source_table"),
                       F.lit(prio).cast("bigint").alias("source_priority"))
             for df, tag, prio, _ in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_by_priority(lines: DataFrame) -> DataFrame:
    """One row per order line: (order_no, customer order no without a final
    reservation suffix, normalised SKU). The row kept has the lowest priority,
    then the smallest raw customer order no; remaining ties are broken by the
    other columns so the choice does not depend on partitioning.

    A min over a struct is combined where the lines are read, so that only one
    row per line and task is sent on, where a window would need them all.
    """
    cols = [c for c in lines.columns]
    order = ["source_priority", "customer_order_no"] + [c for c in cols if c not in ("source_priority", "customer_order_no")]
    best = (
        lines.groupBy(F.col("order_no").alias("_o"), base_customer_order_no().alias("_c"), norm_key("sku").alias("_s"))
        .agg(F.min(F.struct(*order)).alias("_r"))
    )
    return best.select(*[F.col("_r")[c].alias(c) for c in cols])


def in_transit_report(feeds, stock_dates: DataFrame, policy: Policy) -> DataFrame:
    """Open order lines reconciled across feeds, one row per line, rn = 1."""
    lines = dedupe_by_priority(open_order_lines(feeds, stock_dates, policy))
    return lines.withColumn("rn", F.lit(1).cast("bigint"))


IN_TRANSIT_REPORT_COLUMNS = FEED_COLUMNS + ["in_transit_qty", "current_stock_date", "source_table",
                                            "source_priority", "rn"]


def in_transit_by_sku(po_in_transit: DataFrame, stock_dates: DataFrame) -> DataFrame:
    """Quantity in transit per normalised distributor and SKU for the national
    plan: lines of any order type not signed off, or signed off on or after
    the distributor's stock date."""
    df = _with_stock_date(po_in_transit, stock_dates)
    keep = F.col("sign_off_time").isNull() | F.coalesce(utc_date("sign_off_time") >= F.col("current_stock_date"),
                                                        F.lit(False))
    return (
        with_effective_qty(df.where(keep))
        .groupBy(norm_key("distributor_name").alias("distributor_name"), norm_key("sku").alias("sku"))
        .agg(F.sum("in_transit_qty").alias("in_transit_qty"))
    )
