"""Runnable jobs: each takes a session and the folder holding the input tables
and returns the job's result as a DataFrame.

Settings come from the presets in `replenix.policy`; the jobs that persist
results write under the shared folder of `replenix.session`.
"""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenix.functions import norm_key
from replenix.operators import audits as au
from replenix.operators import backtest as bt
from replenix.operators import demand as dm
from replenix.operators import estimates as est
from replenix.operators import grid as gd
from replenix.operators import insights as ins
from replenix.operators import keying_errors as ke
from replenix.operators import reorder as ro
from replenix.operators import stock as st
from replenix.operators import targets as tg
from replenix.operators import transfers as tf
from replenix.operators import transit as tr
from replenix import streaming as streams
from replenix.plans import order_register as reg
from replenix.plans import sell_through_monthly as stm
from replenix.plans.daily_run import daily_planning_run as run_day
from replenix.plans.national import NationalPlan
from replenix.plans.regional import RegionalPlan
from replenix.plans.rollover import roll_over
from replenix.policy import NATIONAL, REGIONAL, Policy, add_months
from replenix.session import content_key, location_key, output_path
from replenix.sources import SCHEMAS, load_inputs, table_path
from replenix.sources.load import load_planning_inputs


def _national(spark: SparkSession, base: str, policy: Policy = NATIONAL) -> NationalPlan:
    return NationalPlan(load_inputs(spark, base), policy)


def _regional(spark: SparkSession, base: str, policy: Policy = REGIONAL) -> RegionalPlan:
    return RegionalPlan(load_inputs(spark, base), policy)


# ---- in-transit report -------------------------------------------------------

def in_transit_report(spark: SparkSession, base: str, policy: Policy = NATIONAL) -> DataFrame:
    """Reconciled open order lines, written as the as_of snapshot of the
    in-transit table (replacing an earlier run for the same as_of); stock rows
    whose date text cannot be read are written beside it."""
    from replenix.plans.in_transit import write_in_transit_snapshot
    return write_in_transit_snapshot(spark, load_inputs(spark, base), policy,
                                     _work(spark, base, "in_transit"))


def stacked_order_feeds(spark: SparkSession, base: str) -> DataFrame:
    return tr.stacked_order_feeds(load_inputs(spark, base).feeds())


def open_order_lines(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    lines = tr.open_order_lines(inp.feeds(), tr.latest_stock_date(inp.stock), NATIONAL)
    return lines.select("order_no", "customer_order_no", "sku", "distributor_name", "source_priority",
                        "current_stock_date", "in_transit_qty")


def deduped_order_lines(spark: SparkSession, base: str) -> DataFrame:
    from replenix.functions import base_customer_order_no
    inp = load_inputs(spark, base)
    lines = tr.dedupe_by_priority(tr.stacked_order_feeds(inp.feeds()))
    return lines.select("order_no", base_customer_order_no().alias("base_customer_order_no"),
                        norm_key("sku").alias("sku"), "customer_order_no", "source_priority")


def effective_transit_qty(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return tr.with_effective_qty(inp.po_in_transit).select(
        "order_no", "customer_order_no", "sku", "distributor_name", "order_qty", "in_transit_qty")


def latest_stock_date(spark: SparkSession, base: str) -> DataFrame:
    return tr.latest_stock_date(load_inputs(spark, base).stock)


def in_transit_by_sku(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return tr.in_transit_by_sku(inp.po_in_transit, tr.latest_stock_date(inp.stock))


def stock_position(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).position


def tagged_stock_position(spark: SparkSession, base: str) -> DataFrame:
    return st.tagged_stock_position(load_inputs(spark, base).stock)


def sales_since_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).since


# ---- master data and demand --------------------------------------------------

def distributor_product_grid(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return gd.distributor_product_grid(inp.distributors, inp.products, NATIONAL.brand_codes)


def flag_blocked_supply(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return gd.flag_blocked_supply(inp.products, inp.sku_policy, NATIONAL.blocked_statuses, NATIONAL.missing_status)


def remapped_sell_through(spark: SparkSession, base: str) -> DataFrame:
    return dm.remap_distributors(load_inputs(spark, base).sell_through, NATIONAL.successors)


def monthly_sell_through(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).monthly


def active_month_average(spark: SparkSession, base: str) -> DataFrame:
    return dm.active_month_average(_national(spark, base).monthly)


def calendar_month_average(spark: SparkSession, base: str) -> DataFrame:
    return dm.calendar_month_average(_national(spark, base).monthly)


def peak_month_demand(spark: SparkSession, base: str) -> DataFrame:
    sales = dm.remap_distributors(load_inputs(spark, base).sell_through, ())
    return dm.peak_month_demand(sales, NATIONAL.recent, NATIONAL.prior)


def peak_with_fallback(spark: SparkSession, base: str) -> DataFrame:
    sales = dm.remap_distributors(load_inputs(spark, base).sell_through, ())
    return dm.peak_with_fallback(dm.peak_month_demand(sales, NATIONAL.recent, NATIONAL.prior))


def weekly_run_rate(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).demand_frame.select(
        "distributor_code", "sku", "avg_weekly_st_am_l3m_qty", "avg_weekly_st_am_l3m_val",
        "avg_weekly_st_lm_qty", "avg_weekly_st_lm_val")


def stock_date_with_fallback(spark: SparkSession, base: str) -> DataFrame:
    plan = _national(spark, base)
    branches = plan.grid.select("distributor_code", "distributor", "_dk").distinct()
    dates = plan.stock_dates.select(F.col("distributor").alias("_dk"), F.col("current_stock_date").alias("_own"))
    return (
        branches.join(dates, "_dk", "left")
        .crossJoin(F.broadcast(tr.national_stock_date(plan.stock_dates)))
        .select("distributor_code", "distributor",
                F.coalesce(F.col("_own"), F.col("national_stock_date")).alias("used_stock_date"),
                (F.col("_own").isNull() & F.col("national_stock_date").isNotNull()).alias("is_fallback"))
    )


def cover_target_by_sku(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).status_frame.select("distributor_code", "sku", "rank", "woi_standard")


def deplete_stock(spark: SparkSession, base: str) -> DataFrame:
    plan = _national(spark, base)
    return plan.with_stock(plan.grid).select(
        "distributor_code", "sku", "ori_current_stock_qty", "ori_current_stock_value", "st_since_stock_date",
        "current_stock_qty", "current_stock_value", "in_transit_stock_qty", "total_stock", "total_stock_value",
        "used_stock_date")


def planning_frame(spark: SparkSession, base: str) -> DataFrame:
    """The grid with supply status, both demand bases, stock after recent
    sales, cover target and cover."""
    return _national(spark, base).stock_frame.select(
        "region", "distributor_company", "distributor_code", "distributor", "distributor_brand", "brand", "sku",
        "product_name", "category", "assortment", "moq", "inner_pcs", "lead_time_week", "lifecycle_status",
        "supply_control_status_gt", "blocked", "rank", "woi_standard", "price_for_distri", "price_for_store",
        "avg_am_l3m_st_qty", "avg_am_l3m_st_value", "last_month_st_qty", "last_month_st_value",
        "avg_weekly_st_am_l3m_qty", "avg_weekly_st_am_l3m_val", "avg_weekly_st_lm_qty", "avg_weekly_st_lm_val",
        "ori_current_stock_qty", "st_since_stock_date", "current_stock_qty", "in_transit_stock_qty", "total_stock",
        "current_stock_value", "in_transit_stock_value", "total_stock_value", "used_stock_date",
        "current_woi_by_am_l3m", "current_woi_by_lm")


def weeks_of_inventory(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).stock_frame.select(
        "distributor_code", "sku", "total_stock", "current_woi_by_am_l3m", "current_woi_by_lm")


def group_weeks_of_inventory(spark: SparkSession, base: str) -> DataFrame:
    f = _national(spark, base).stock_frame
    return (
        f.groupBy("distributor_code", F.col("_bk").alias("brand"))
        .agg(F.sum("total_stock").alias("total_stock"),
             F.sum("avg_weekly_st_am_l3m_qty").alias("_wa"), F.sum("avg_weekly_st_lm_qty").alias("_wl"))
        .select("distributor_code", "brand", "total_stock",
                F.when(F.col("_wa") != 0, F.col("total_stock") / F.col("_wa")).alias("dist_woi_am_l3m"),
                F.when(F.col("_wl") != 0, F.col("total_stock") / F.col("_wl")).alias("dist_woi_lm"))
    )


def overstock_distributors(spark: SparkSession, base: str) -> DataFrame:
    g = group_weeks_of_inventory(spark, base)
    limit = NATIONAL.overstock_weeks
    am = F.coalesce(F.col("dist_woi_am_l3m") >= limit, F.lit(False))
    lm = F.coalesce(F.col("dist_woi_lm") >= limit, F.lit(False))
    return g.where(am | lm).withColumns({"overstocked_am": am, "overstocked_lm": lm})


def brand_targets(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).brand_targets.select("distributor_code", "brand", "target_si")


def po_value_mtd(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return tg.po_value_mtd(inp.po_tracking_mtd, inp.products)


def target_remaining(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).target_remaining.select(
        "distributor_code", "brand", "target_si", "order_val", "target_remaining")


def base_buffer(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).buffer_frame.select(
        "distributor_code", "sku", F.col("base_buffer_by_am_l3m_qty").alias("buffer_plan_by_am_l3m_qty"),
        F.col("base_buffer_by_lm_qty").alias("buffer_plan_by_lm_qty"))


def month_end_projection(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).buffer_frame.select(
        "distributor_code", "sku", "days_remaining", "expected_consumption_to_month_end",
        F.col("projected_stock_end_lm").alias("projected_stock_end"),
        F.col("required_stock_lm").alias("required_stock"))


def gap_buffer(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).buffer_frame.select(
        "distributor_code", "sku", "buffer_plan_by_am_l3m_qty", "buffer_plan_by_lm_qty")


def buffer_totals(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).allocation_frame.select(
        "distributor_code", "sku", F.col("_bk").alias("brand"), "buffer_plan_by_am_l3m_val", "buffer_plan_by_lm_val",
        "total_buffer_am_val", "total_buffer_lm_val", "target_remaining")


def headroom(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).allocation_frame.select("distributor_code", "sku", "headroom_am", "headroom_lm")


def allocate_target_gap(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).allocation_frame.select(
        "distributor_code", "sku", "buffer_plan_by_am_l3m_val_aloc", "buffer_plan_by_lm_val_aloc")


def round_to_pack(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).allocation_frame.select(
        "distributor_code", "sku", "inner_pcs_adj", "buffer_plan_by_am_l3m_qty_adj", "buffer_plan_by_lm_qty_adj")


def contribution_share(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).contribution


def split_launch_quota(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).split


def launch_orders(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).launch_orders


def rebalance_quota(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).rebalanced


def remaining_quota(spark: SparkSession, base: str) -> DataFrame:
    return _regional(spark, base).remaining


def apply_launch_override(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).final_frame.select(
        "distributor_code", "sku", "buffer_plan_by_am_l3m_qty_adj", "buffer_plan_by_lm_qty_adj",
        "remaining_allocation_qty_region")


def post_order_cover(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).final_frame.select(
        "distributor_code", "sku", "buffer_plan_by_am_l3m_val_adj", "buffer_plan_by_lm_val_adj",
        "woi_after_buffer_plan_by_am_l3m", "woi_after_buffer_plan_by_lm")


def month_end_cover(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).final_frame.select("distributor_code", "sku", "woi_end_of_month_by_lm")


def sell_through_potential(spark: SparkSession, base: str) -> DataFrame:
    return _national(spark, base).final_frame.select(
        "distributor_code", "sku", "st_potential_by_am_l3m_qty", "st_potential_by_am_l3m_val",
        "st_potential_by_lm_qty", "st_potential_by_lm_val")


def stock_analysis(spark: SparkSession, base: str, policy: Policy = NATIONAL) -> DataFrame:
    return _national(spark, base, policy).report()


def plan_rollover(spark: SparkSession, base: str, policy: Policy = NATIONAL,
                  next_as_of: date | None = None) -> DataFrame:
    """Each suggested order today and on the first day of next month (or on
    `next_as_of`), and the change in pieces and value."""
    return roll_over(load_inputs(spark, base), policy, next_as_of or add_months(policy.as_of, 1))


def branch_transfer_plan(spark: SparkSession, base: str) -> DataFrame:
    """Spare stock that branches of one company can send each other before
    anything new is ordered."""
    plan = _national(spark, base)
    return tf.match_transfers(tf.spare_and_needed(plan.with_stock(plan.demand_frame)))


def reorder_points(spark: SparkSession, base: str, policy: Policy = NATIONAL, weeks: int = 13) -> DataFrame:
    """Safety stock and reorder point per planned pair from the variation of
    its weekly sales, keying errors left out."""
    plan = _national(spark, base, policy)
    week = ro.week_in(ro.full_weeks_before(policy.as_of, weeks))
    counts = ke.clean_period_counts(plan.inputs.sell_through, policy.successors, week)
    return ro.reorder_points(plan.with_stock(plan.grid), ro.weekly_variation(counts, weeks)).select(
        "distributor_code", "sku", "mean_weekly_qty", "sd_weekly_qty", "safety_stock", "reorder_point", "total_stock",
        "order_now")


def demand_basis_backtest(spark: SparkSession, base: str, policy: Policy = NATIONAL, months: int = 4) -> DataFrame:
    """Forecast errors of the three demand bases over the last `months` full
    months, per brand, keying errors left out."""
    inp = load_inputs(spark, base)
    seen = bt.months_for(add_months(policy.as_of, -months), policy.previous_month)
    counts = ke.clean_period_counts(inp.sell_through, policy.successors, bt.month_in(seen))
    return bt.demand_basis_errors(counts, inp.products, seen)


# ---- regional plan -----------------------------------------------------------

def rank_assortment(spark: SparkSession, base: str) -> DataFrame:
    return _regional(spark, base).tiered_frame.select(
        "distributor", "sku", F.col("avg_am_l3m_st_qty").alias("avg_am_qty"), "assortment_rank",
        F.col("assortment").alias("tier"), "woi_standard")


def regional_month_end_projection(spark: SparkSession, base: str) -> DataFrame:
    return _regional(spark, base).final_frame.select(
        "region", "distributor_code", "distributor", "sku", "used_stock_date", "days_remaining",
        "expected_consumption_to_month_end_am_l3m", "expected_consumption_to_month_end_lm",
        "projected_stock_end_am_l3m", "projected_stock_end_lm", "required_stock_am_l3m", "required_stock_lm",
        "buffer_plan_by_am_l3m_qty", "buffer_plan_by_lm_qty", "buffer_plan_by_lm_qty_adj",
        "woi_end_of_month_by_l3m")


def round_to_unit(spark: SparkSession, base: str) -> DataFrame:
    return _regional(spark, base).rounded_frame.select(
        "distributor_code", "sku", "inner_pcs", "inner_pcs_adj", "buffer_plan_by_am_l3m_qty",
        "buffer_plan_by_lm_qty", "buffer_plan_by_am_l3m_qty_adj", "buffer_plan_by_lm_qty_adj")


def po_suggestion(spark: SparkSession, base: str, policy: Policy = REGIONAL) -> DataFrame:
    return _regional(spark, base, policy).report()


def stockout_risk(spark: SparkSession, base: str) -> DataFrame:
    f = _national(spark, base).stock_frame
    return (
        f.where((F.col("avg_weekly_st_am_l3m_qty") > 0)
                & (F.col("current_woi_by_am_l3m") < F.col("lead_time_week") + F.lit(1.0)))
        .select("distributor_code", "sku", "lead_time_week", "avg_weekly_st_am_l3m_qty", "current_woi_by_am_l3m")
    )


def assortment_gaps(spark: SparkSession, base: str) -> DataFrame:
    plan = _regional(spark, base)
    tiers = plan.tiered_frame.where(F.col("assortment") == plan.policy.tiers[0][0])
    pos = plan.stock.select(F.col("distributor").alias("_dk"), F.col("sku").alias("_sk"),
                            F.col("current_stock_qty").alias("_on"))
    return (
        tiers.join(pos, ["_dk", "_sk"], "left")
        .withColumn("current_stock_qty", F.coalesce(F.col("_on"), F.lit(0.0)))
        .where(F.col("current_stock_qty") <= 0)
        .select("distributor", "sku", "assortment_rank", F.col("avg_am_l3m_st_qty").alias("avg_am_qty"),
                "current_stock_qty")
    )


# ---- audits ------------------------------------------------------------------

def key_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return au.key_spelling_variants([
        ("distributors.distributor", inp.distributors, "distributor"),
        ("sell_through.distributor_name", inp.sell_through, "distributor_name"),
        ("sell_through.product_id", inp.sell_through, "product_id"),
        ("stock.distributor", inp.stock, "distributor"),
        ("stock.prod_id", inp.stock, "prod_id"),
        ("targets.distributor", inp.targets, "distributor"),
        ("po_tracking_all.distributor_name", inp.po_tracking_all, "distributor_name"),
        ("po_tracking_all.sku", inp.po_tracking_all, "sku"),
    ])


def audit_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return au.audit_duplicate_keys({t: inp.table(t) for t in
                                    ("distributors", "products", "sku_policy", "targets", "launch_quota")})


def audit_join_fanout(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    grid = gd.distributor_product_grid(inp.distributors, inp.products, NATIONAL.brand_codes)
    return au.audit_join_fanout(grid, inp.stock)


def audit_orphan_stock(spark: SparkSession, base: str) -> DataFrame:
    plan = _national(spark, base)
    return au.audit_orphan_stock(plan.position, plan.grid, "KVX")


def audit_control_total(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return au.audit_control_total([
        ("recent_sell_through", inp.sell_through.where(dm.in_window(NATIONAL.recent)), "quantity"),
        ("current_stock", inp.stock.where(norm_key("tagging") == "CURRENT STOCK"), "stock"),
        ("in_transit_ordered", inp.po_in_transit, "order_qty"),
        ("mtd_ordered", inp.po_tracking_mtd, "order_qty"),
    ])


def repeated_fact_rows(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return au.repeated_fact_rows({t: inp.table(t) for t in (
        "sell_through", "stock", "po_in_transit", "po_tracking_mtd", "po_shipment_mtd", "po_shipment_all",
        "po_tracking_all")})


def stock_snapshot_quality(spark: SparkSession, base: str) -> DataFrame:
    return au.stock_snapshot_quality(load_inputs(spark, base).stock)


def keying_error_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Sales rows whose quantity is far too large to be real, beside their
    SKU's typical one. Each run writes all clean rows and, apart from them, all
    suspect ones to a new folder."""
    folder = os.path.join(_work(spark, base, "sales_by_quality"), uuid.uuid4().hex)
    return ke.write_by_quality(load_inputs(spark, base).sell_through, folder)[1]


# ---- sales, orders and stock reporting ---------------------------------------

def weekly_sell_through_series(spark: SparkSession, base: str) -> DataFrame:
    return ins.weekly_sell_through_series(load_inputs(spark, base).sell_through)


def rolling_three_month_demand(spark: SparkSession, base: str) -> DataFrame:
    return ins.rolling_three_month_demand(load_inputs(spark, base).sell_through)


def new_and_lost_skus(spark: SparkSession, base: str) -> DataFrame:
    return ins.new_and_lost_skus(load_inputs(spark, base).sell_through, NATIONAL.recent, NATIONAL.prior)


def returns_share(spark: SparkSession, base: str) -> DataFrame:
    return ins.returns_share(load_inputs(spark, base).sell_through, NATIONAL.as_of.year)


def top_skus_per_region(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return ins.top_skus_per_region(inp.sell_through, inp.distributors, NATIONAL.recent, 10)


def regional_sell_through_rollup(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return ins.regional_sell_through_rollup(inp.sell_through, inp.distributors, inp.products, NATIONAL.as_of.year)


def sell_in_attainment(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return ins.sell_in_attainment(inp.targets, inp.po_tracking_all, inp.products, NATIONAL.target_columns,
                                  date(2025, 5, 1), NATIONAL.month_end)


def sell_out_attainment(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return ins.sell_out_attainment(inp.targets, inp.sell_through, inp.products, NATIONAL.target_columns,
                                   date(NATIONAL.as_of.year, 1, 1), NATIONAL.month_end)


def launch_sku_uptake(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return ins.launch_sku_uptake(inp.launch_quota, inp.po_tracking_all)


def stock_value_by_region(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return ins.stock_value_by_region(inp.stock, inp.distributors, inp.products)


def observed_lead_time(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return ins.observed_lead_time(inp.po_tracking_all, inp.distributors)


def fill_rate_by_distributor(spark: SparkSession, base: str) -> DataFrame:
    return ins.fill_rate_by_distributor(load_inputs(spark, base).po_shipment_all)


def order_stage_funnel(spark: SparkSession, base: str) -> DataFrame:
    return ins.order_stage_funnel(load_inputs(spark, base).po_tracking_all)


def feed_overlap_counts(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return ins.feed_overlap_counts([(name, df) for df, _, _, name in inp.feeds()])


def reservation_suffix_groups(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    return ins.reservation_suffix_groups([(name, df) for df, _, _, name in inp.feeds()])


# ---- persisted tables, streams and the daily run -----------------------------

def _work(spark: SparkSession, base: str, name: str) -> str:
    return output_path(spark, name, location_key(spark, base))


def planning_inputs_load(spark: SparkSession, base: str) -> DataFrame:
    return load_planning_inputs(spark, base, _work(spark, base, "inputs"))


def sell_through_monthly_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the files of sell_through that are new or changed into the
    monthly table, in one batch."""
    table = _work(spark, base, "sell_through_monthly")
    rows = spark.read.schema(SCHEMAS["sell_through"]).parquet(table_path(base, "sell_through"))
    stm.merge_files(spark, table, rows)
    return stm.monthly_table(spark, table)


def sell_through_stream_monthly(spark: SparkSession, base: str) -> DataFrame:
    return streams.sell_through_monthly_stream(spark, base, _work(spark, base, "streams"))


def stock_snapshot_stream(spark: SparkSession, base: str) -> DataFrame:
    return streams.stock_snapshot_stream(spark, base, _work(spark, base, "streams"))


def in_transit_stream(spark: SparkSession, base: str) -> DataFrame:
    return streams.in_transit_stream(spark, base, _work(spark, base, "streams"), NATIONAL)


def daily_planning_run(spark: SparkSession, base: str, national: Policy = NATIONAL,
                       regional: Policy = REGIONAL) -> DataFrame:
    return run_day(spark, base, _work(spark, base, "daily"), national, regional)


def order_line_register(spark: SparkSession, base: str) -> DataFrame:
    inp = load_inputs(spark, base)
    register = _work(spark, base, "order_register")
    versions = {name: content_key(spark, table_path(base, name))[-10:] for _, _, _, name in inp.feeds()}
    reg.upsert_feeds(spark, register, {name: (versions[name], df) for df, _, _, name in inp.feeds()})
    return reg.read_register(spark, register)


# ---- estimates ---------------------------------------------------------------

def approx_active_skus(spark: SparkSession, base: str) -> DataFrame:
    return est.approx_active_skus(load_inputs(spark, base).sell_through)


def approx_quantity_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return est.approx_quantity_quantiles(load_inputs(spark, base).sell_through, NATIONAL.recent)


def demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """October forecast learned from January to September."""
    return est.demand_forecast(load_inputs(spark, base).sell_through, NATIONAL.previous_month,
                               date(NATIONAL.as_of.year, 1, 1))
