"""Sales, order and stock reporting built on the same inputs as the plans.

All of these are grouped aggregates over the fact tables, keyed by
normalised text; Spark's map-side partial aggregation keeps the hot branch's
rows from reaching one task whole. Lookups of region and brand join small
per-key aggregates of the master tables, never the facts against each other.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenix.functions import month_start, norm_key, parse_decimal, parse_ymd, safe_div, utc_date
from replenix.operators.demand import in_window
from replenix.operators.grid import small_dim


def region_lookup(distributors: DataFrame) -> DataFrame:
    """Normalised distributor -> smallest normalised region among its rows."""
    return distributors.groupBy(norm_key("distributor").alias("_dk")).agg(F.min(norm_key("region")).alias("_region"))


def brand_lookup(products: DataFrame) -> DataFrame:
    """Normalised SKU -> normalised brand."""
    return products.groupBy(norm_key("sku").alias("_sk")).agg(F.min(norm_key("brand")).alias("_brand"))


def _with_region(df: DataFrame, distributors: DataFrame, dk: str = "_dk") -> DataFrame:
    return df.join(region_lookup(distributors).withColumnRenamed("_dk", dk), dk, "left") \
        .withColumn("region", F.coalesce(F.col("_region"), F.lit("UNASSIGNED"))).drop("_region")


def weekly_sell_through_series(sales: DataFrame) -> DataFrame:
    """Net quantity per distributor, SKU and ISO week (Monday start)."""
    return (
        sales.where(F.col("calendar_date").isNotNull())
        .groupBy(norm_key("distributor_name").alias("distributor_name"), norm_key("product_id").alias("sku"),
                 F.date_trunc("week", F.col("calendar_date")).cast("date").alias("week_start"))
        .agg(F.sum("quantity").alias("net_qty"), F.count(F.lit(1)).alias("rows"))
    )


def rolling_three_month_demand(sales: DataFrame) -> DataFrame:
    """Monthly net with a trailing three-calendar-month total and active-month
    average. The trailing frame is a range over a month index, so missing
    months count as 0; the window is partitioned by (distributor, SKU)."""
    monthly = (
        sales.where(F.col("calendar_date").isNotNull())
        .groupBy(norm_key("distributor_name").alias("distributor_name"), norm_key("product_id").alias("sku"),
                 month_start("calendar_date").alias("month"))
        .agg(F.sum("quantity").alias("monthly_qty"))
        .withColumn("_mi", F.year("month") * 12 + F.month("month"))
    )
    w = Window.partitionBy("distributor_name", "sku").orderBy("_mi").rangeBetween(-2, 0)
    return (
        monthly.withColumns({
            "trailing_qty": F.coalesce(F.sum("monthly_qty").over(w), F.lit(0.0)),
            "trailing_active_months": F.count(F.when(F.col("monthly_qty") != 0, True)).over(w),
        })
        .withColumn("trailing_avg_am", F.coalesce(safe_div(F.col("trailing_qty"), F.col("trailing_active_months")),
                                                  F.lit(0.0)))
        .drop("_mi")
    )


def new_and_lost_skus(sales: DataFrame, recent: tuple[date, date], prior: tuple[date, date]) -> DataFrame:
    rec = in_window(recent)
    pri = in_window(prior)
    agg = (
        sales.where(rec | pri)
        .groupBy(norm_key("distributor_name").alias("distributor_name"), norm_key("product_id").alias("sku"))
        .agg(F.coalesce(F.sum(F.when(rec, F.col("quantity"))), F.lit(0.0)).alias("recent_qty"),
             F.coalesce(F.sum(F.when(pri, F.col("quantity"))), F.lit(0.0)).alias("prior_qty"))
    )
    status = (F.when((F.col("recent_qty") > 0) & (F.col("prior_qty") <= 0), F.lit("new"))
              .when((F.col("prior_qty") > 0) & (F.col("recent_qty") <= 0), F.lit("lost")))
    return agg.withColumn("status", status).where(F.col("status").isNotNull()) \
        .select("distributor_name", "sku", "status", "recent_qty", "prior_qty")


def returns_share(sales: DataFrame, year: int) -> DataFrame:
    q = F.col("quantity")
    return (
        sales.where(in_window((date(year, 1, 1), date(year, 12, 31))) & q.isNotNull())
        .groupBy(norm_key("distributor_name").alias("distributor_name"), norm_key("brand").alias("brand"))
        .agg(F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0.0)).alias("sold_qty"),
             F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0.0)).alias("returned_qty"))
        .withColumn("return_rate", safe_div(F.col("returned_qty"), F.col("sold_qty")))
    )


def top_skus_per_region(sales: DataFrame, distributors: DataFrame, window: tuple[date, date], k: int) -> DataFrame:
    """Top-k SKUs per region by net quantity: aggregate first (per distributor
    and SKU, then per region and SKU), rank within each region's SKUs."""
    per_dist = (
        sales.where(in_window(window) & F.col("quantity").isNotNull())
        .groupBy(norm_key("distributor_name").alias("_dk"), norm_key("product_id").alias("sku"))
        .agg(F.sum("quantity").alias("_q"))
    )
    per_region = _with_region(per_dist, distributors).groupBy("region", "sku").agg(F.sum("_q").alias("net_qty"))
    w = Window.partitionBy("region").orderBy(F.col("net_qty").desc(), F.col("sku"))
    return per_region.withColumn("sku_rank", F.row_number().over(w).cast("bigint")).where(F.col("sku_rank") <= k)


def regional_sell_through_rollup(sales: DataFrame, distributors: DataFrame, products: DataFrame,
                                 year: int) -> DataFrame:
    """Net quantity and store value by region, brand and month with region and
    national subtotals (a rollup of the per-key aggregate)."""
    price = products.groupBy(norm_key("sku").alias("_sk")).agg(F.min(norm_key("brand")).alias("_brand"),
                                                               F.max("price_for_store").alias("_p"))
    base = (
        sales.where(in_window((date(year, 1, 1), date(year, 12, 31))) & F.col("quantity").isNotNull())
        .groupBy(norm_key("distributor_name").alias("_dk"), norm_key("product_id").alias("_sk"),
                 month_start("calendar_date").alias("month"))
        .agg(F.sum("quantity").alias("_q"))
    )
    keyed = (
        _with_region(base, distributors)
        .join(small_dim(price), "_sk", "left")
        .withColumn("brand", F.coalesce(F.col("_brand"), F.lit("UNKNOWN")))
        .withColumn("_v", F.col("_q") * F.coalesce(F.col("_p"), F.lit(0.0)))
        .groupBy("region", "brand", "month")
        .agg(F.sum("_q").alias("net_qty"), F.sum("_v").alias("net_value"))
    )
    rb = keyed.select(F.lit("region_brand").alias("level"), "region", "brand", "month", "net_qty", "net_value")
    r = keyed.groupBy("region", "month").agg(F.sum("net_qty").alias("net_qty"), F.sum("net_value").alias("net_value")) \
        .select(F.lit("region").alias("level"), "region", F.lit(None).cast("string").alias("brand"), "month",
                "net_qty", "net_value")
    a = keyed.groupBy("month").agg(F.sum("net_qty").alias("net_qty"), F.sum("net_value").alias("net_value")) \
        .select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("region"),
                F.lit(None).cast("string").alias("brand"), "month", "net_qty", "net_value")
    return reduce(DataFrame.unionByName, [rb, r, a])


def _monthly_targets(targets: DataFrame, subject: str, target_columns, start: date, end: date) -> DataFrame:
    stack = F.explode(F.array(*[F.struct(F.lit(b).alias("brand"), F.col(c).alias("value"))
                                for b, c in target_columns]))
    return (
        targets.where((norm_key("type_subject") == subject) & in_window((start, end)))
        .select(norm_key("distributor").alias("distributor"), month_start("calendar_date").alias("month"),
                stack.alias("_t"))
        .groupBy("distributor", "month", F.col("_t.brand").alias("brand"))
        .agg(F.sum("_t.value").alias("target"))
        .where(F.col("target").isNotNull())
    )


def sell_in_attainment(targets: DataFrame, po: DataFrame, products: DataFrame, target_columns,
                       start: date, end: date) -> DataFrame:
    t = _monthly_targets(targets, "SELL IN", target_columns, start, end)
    price = products.groupBy(norm_key("sku").alias("_sk")).agg(F.min(norm_key("brand")).alias("brand"),
                                                               F.max("price_for_distri").alias("_p"))
    v = (
        po.where(in_window((start, end), "order_date")).distinct()
        .withColumn("_sk", norm_key("sku")).drop("brand")
        .join(small_dim(price), "_sk")
        .groupBy(norm_key("distributor_name").alias("distributor"), month_start("order_date").alias("month"), "brand")
        .agg(F.sum(F.coalesce(F.col("order_qty"), F.lit(0.0)) * F.coalesce(F.col("_p"), F.lit(0.0))).alias("po_value"))
    )
    return (
        t.join(v, ["distributor", "month", "brand"], "left")
        .withColumn("po_value", F.coalesce(F.col("po_value"), F.lit(0.0)))
        .withColumn("attainment", safe_div(F.col("po_value"), F.col("target")))
        .select("distributor", "month", "brand", "target", "po_value", "attainment")
    )


def sell_out_attainment(targets: DataFrame, sales: DataFrame, products: DataFrame, target_columns,
                        start: date, end: date) -> DataFrame:
    t = _monthly_targets(targets, "SELL OUT", target_columns, start, end)
    price = products.groupBy(norm_key("sku").alias("_sk")).agg(F.min(norm_key("brand")).alias("brand"),
                                                               F.max("price_for_store").alias("_p"))
    per_sku = (
        sales.where(in_window((start, end)))
        .groupBy(norm_key("distributor_name").alias("distributor"), month_start("calendar_date").alias("month"),
                 norm_key("product_id").alias("_sk"))
        .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0.0))).alias("_q"))
    )
    v = (
        per_sku.join(small_dim(price), "_sk")
        .groupBy("distributor", "month", "brand")
        .agg(F.sum(F.col("_q") * F.coalesce(F.col("_p"), F.lit(0.0))).alias("st_value"))
    )
    return (
        t.join(v, ["distributor", "month", "brand"], "left")
        .withColumn("st_value", F.coalesce(F.col("st_value"), F.lit(0.0)))
        .withColumn("attainment", safe_div(F.col("st_value"), F.col("target")))
        .select("distributor", "month", "brand", "target", "st_value", "attainment")
    )


def launch_sku_uptake(quota: DataFrame, po: DataFrame) -> DataFrame:
    q = (
        quota.groupBy(norm_key("region").alias("region"), norm_key("sku").alias("sku"),
                      month_start("calendar_date").alias("month"))
        .agg(F.sum("allocation").alias("quota"))
    )
    o = (
        po.distinct()
        .groupBy(norm_key("region").alias("region"), norm_key("sku").alias("sku"),
                 month_start("order_date").alias("month"))
        .agg(F.sum("order_qty").alias("ordered"))
    )
    return (
        q.join(o, ["region", "sku", "month"], "left")
        .withColumn("ordered", F.coalesce(F.col("ordered"), F.lit(0.0)))
        .withColumn("uptake", safe_div(F.col("ordered"), F.col("quota")))
    )


def stock_value_by_region(stock: DataFrame, distributors: DataFrame, products: DataFrame) -> DataFrame:
    rows = (
        stock.where(norm_key("tagging") == "CURRENT STOCK")
        .select(norm_key("distributor").alias("_dk"), norm_key("prod_id").alias("_sk"),
                parse_ymd("date").alias("_d"), "stock")
        .where(F.col("_d").isNotNull())
    )
    latest = rows.groupBy("_dk").agg(F.max("_d").alias("_d"))
    counted = rows.join(latest, ["_dk", "_d"]).where(F.col("stock").isNotNull())
    price = products.groupBy(norm_key("sku").alias("_sk")).agg(F.min(norm_key("brand")).alias("_brand"),
                                                               F.max("price_for_distri").alias("_p"))
    per = counted.groupBy("_dk", "_sk").agg(F.sum("stock").alias("_q"))
    return (
        _with_region(per, distributors)
        .join(small_dim(price), "_sk", "left")
        .withColumn("brand", F.coalesce(F.col("_brand"), F.lit("UNKNOWN")))
        .groupBy("region", "brand")
        .agg(F.sum("_q").alias("on_hand_qty"),
             F.sum(F.col("_q") * F.coalesce(F.col("_p"), F.lit(0.0))).alias("on_hand_value"))
    )


def observed_lead_time(po: DataFrame, distributors: DataFrame) -> DataFrame:
    rows = (
        po.where((norm_key("sales_order_type") == "GT DIRECT PURCHASE") & F.col("sign_off_time").isNotNull()
                 & F.col("order_date").isNotNull())
        .distinct()
        .select(norm_key("distributor_name").alias("distributor_name"),
                F.datediff(utc_date("sign_off_time"), F.col("order_date")).alias("_days"))
    )
    master = distributors.groupBy(norm_key("distributor").alias("distributor_name")) \
        .agg(F.max(parse_decimal("lead_time_week")).alias("master_lead_time_week"))
    return (
        rows.groupBy("distributor_name")
        .agg(F.count(F.lit(1)).alias("received_lines"), F.avg("_days").alias("avg_lead_days"),
             F.max("_days").cast("bigint").alias("max_lead_days"))
        .join(master, "distributor_name", "left")
    )


def fill_rate_by_distributor(shipments: DataFrame) -> DataFrame:
    return (
        shipments.where(F.col("order_date").isNotNull()).distinct()
        .groupBy(norm_key("distributor_name").alias("distributor_name"), month_start("order_date").alias("month"))
        .agg(F.sum(F.coalesce(F.col("order_qty"), F.lit(0.0))).alias("ordered_qty"),
             F.sum(F.coalesce(F.col("outbound_qty"), F.lit(0.0))).alias("shipped_qty"))
        .withColumn("fill_rate", safe_div(F.col("shipped_qty"), F.col("ordered_qty")))
    )


def order_stage_funnel(po: DataFrame) -> DataFrame:
    lines = (
        po.where(F.col("order_date").isNotNull())
        .groupBy("order_no", norm_key("sku").alias("_sk"))
        .agg(F.min("order_date").alias("_first"),
             F.max(F.coalesce(F.col("delivery_notice_qty") > 0, F.lit(False))).alias("_n"),
             F.max(F.coalesce(F.col("prepare_qty") > 0, F.lit(False))).alias("_p"),
             F.max(F.coalesce(F.col("outbound_qty") > 0, F.lit(False))).alias("_s"),
             F.max(F.col("sign_off_time").isNotNull()).alias("_r"))
    )
    return (
        lines.groupBy(month_start("_first").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"),
             F.count(F.when(F.col("_n"), True)).alias("noticed"),
             F.count(F.when(F.col("_p"), True)).alias("prepared"),
             F.count(F.when(F.col("_s"), True)).alias("shipped"),
             F.count(F.when(F.col("_r"), True)).alias("received"))
    )


def feed_overlap_counts(feeds: list[tuple[str, DataFrame]]) -> DataFrame:
    """Shared order lines for every pair of feeds (a <= b by name).

    Lines are stacked with their feed, reduced to one row per line holding
    the sorted set of feeds that contain it, and the pairs of that small set
    are counted; no feed is joined against another.
    """
    parts = [df.where(F.col("order_no").isNotNull() & F.col("sku").isNotNull())
             .select("order_no", norm_key("sku").alias("_sk"), F.lit(name).alias("feed"))
             for name, df in feeds]
    per_line = reduce(DataFrame.unionByName, parts).groupBy("order_no", "_sk") \
        .agg(F.array_sort(F.collect_set("feed")).alias("_feeds"))
    pairs = per_line.select(F.explode("_feeds").alias("feed_a"), "_feeds") \
        .select("feed_a", F.explode("_feeds").alias("feed_b")).where(F.col("feed_a") <= F.col("feed_b"))
    counts = pairs.groupBy("feed_a", "feed_b").agg(F.count(F.lit(1)).alias("shared_lines"))
    names = sorted(n for n, _ in feeds)
    spark = feeds[0][1].sparkSession
    all_pairs = spark.createDataFrame([(a, b) for i, a in enumerate(names) for b in names[i:]],
                                      "feed_a string, feed_b string")
    return all_pairs.join(F.broadcast(counts), ["feed_a", "feed_b"], "left") \
        .withColumn("shared_lines", F.coalesce(F.col("shared_lines"), F.lit(0)).cast("bigint"))


def reservation_suffix_groups(feeds: list[tuple[str, DataFrame]]) -> DataFrame:
    from replenix.functions import base_customer_order_no
    parts = [df.where(F.col("order_no").isNotNull() & F.col("customer_order_no").isNotNull())
             .select("order_no", "customer_order_no", norm_key("sku").alias("sku"), F.lit(name).alias("feed"))
             for name, df in feeds]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("order_no", base_customer_order_no().alias("base_customer_order_no"), "sku")
        .agg(F.count_distinct("customer_order_no").alias("variants"), F.count_distinct("feed").alias("feeds"))
        .where(F.col("variants") >= 2)
    )
