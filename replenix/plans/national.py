"""National stock analysis: order plan per active distributor and carried SKU.

The plan is a chain of lazy stages over the distributor x product grid. Each
stage adds columns with joins against inputs aggregated to the grid's key
first (demand, stock, targets, quotas), so every join is many-to-one on
normalised keys and the grid never multiplies. Group steps use windows over
(distributor_code, brand) - one brand's catalogue per partition.

Shuffles at scale: one partial aggregation of sell-through (shared by both
demand bases), one of the stock report and the in-transit feed, one of the
launch-brand sales since each snapshot, and the joins of those aggregates
with the grid on (distributor, SKU).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenix.functions import norm_key
from replenix.operators import demand as dm
from replenix.operators import launch as ln
from replenix.operators import replenish as rp
from replenix.operators import stock as st
from replenix.operators import targets as tg
from replenix.operators import transit as tr
from replenix.operators.grid import distributor_product_grid, sku_policy_for_grid, with_keys
from replenix.policy import NATIONAL, Policy
from replenix.session import materialize
from replenix.sources import Inputs

REPORT_COLUMNS = [
    "region", "distributor_company", "distributor_code", "distributor", "distributor_brand", "brand", "sku",
    "product_name", "category", "assortment", "woi_standard", "moq", "rank", "supply_control_status_gt",
    "price_for_distri", "price_for_store", "avg_am_l3m_st_qty", "avg_am_l3m_st_value", "last_month_st_qty",
    "last_month_st_value", "avg_weekly_st_am_l3m_qty", "avg_weekly_st_am_l3m_val", "avg_weekly_st_lm_qty",
    "avg_weekly_st_lm_val", "ori_current_stock_qty", "ori_current_stock_value", "st_since_stock_date",
    "used_stock_date", "current_stock_qty", "current_stock_value", "in_transit_stock_qty", "in_transit_stock_value",
    "total_stock", "total_stock_value", "current_woi_by_am_l3m", "current_woi_by_lm", "buffer_plan_by_am_l3m_qty_adj",
    "buffer_plan_by_am_l3m_val_adj", "buffer_plan_by_lm_qty_adj", "buffer_plan_by_lm_val_adj",
    "woi_after_buffer_plan_by_am_l3m", "woi_after_buffer_plan_by_lm", "expected_consumption_to_month_end",
    "woi_end_of_month_by_lm", "remaining_allocation_qty_region", "st_potential_by_am_l3m_qty",
    "st_potential_by_am_l3m_val", "st_potential_by_lm_qty", "st_potential_by_lm_val",
]

SORT = ["region", "distributor_company", "distributor", "sku"]


class NationalPlan:
    """Stages of the national plan; every attribute is a lazy DataFrame."""

    def __init__(self, inputs: Inputs, policy: Policy = NATIONAL):
        self.inputs = inputs
        self.policy = policy

    # ---- inputs aggregated to the planning key -------------------------
    @cached_property
    def grid(self) -> DataFrame:
        g = distributor_product_grid(self.inputs.distributors, self.inputs.products, self.policy.brand_codes)
        return with_keys(g).withColumn("_bk", norm_key("brand"))

    @cached_property
    def stock_dates(self) -> DataFrame:
        return tr.latest_stock_date(self.inputs.stock)

    @cached_property
    def sales(self) -> DataFrame:
        return dm.remap_distributors(self.inputs.sell_through, self.policy.successors)

    @cached_property
    def monthly(self) -> DataFrame:
        return dm.monthly_sell_through(self.sales, self.policy.recent)

    @cached_property
    def demand(self) -> DataFrame:
        """Both demand bases from one aggregation of the monthly sums."""
        return (
            dm.active_month_average(self.monthly)
            .withColumn("last_month_qty", F.col("total_qty") / F.lit(3.0))
        )

    @cached_property
    def in_transit(self) -> DataFrame:
        return tr.in_transit_by_sku(self.inputs.po_in_transit, self.stock_dates)

    @cached_property
    def position(self) -> DataFrame:
        return st.stock_position(self.inputs.stock, self.in_transit)

    @cached_property
    def since(self) -> DataFrame:
        return st.sales_since_snapshot(self.inputs.sell_through, self.stock_dates, self.policy)

    # ---- frame stages ---------------------------------------------------
    @cached_property
    def status_frame(self) -> DataFrame:
        f = sku_policy_for_grid(self.grid, self.inputs.sku_policy, self.policy.blocked_statuses,
                                self.policy.missing_status)
        return f.withColumn("woi_standard", F.col("sku_woi_standard"))

    @cached_property
    def demand_frame(self) -> DataFrame:
        d = self.demand.select(F.col("distributor_name").alias("_dk"), F.col("sku").alias("_sk"),
                               F.col("avg_am_qty").alias("_am"), F.col("last_month_qty").alias("_lm"))
        f = self.status_frame.join(d, ["_dk", "_sk"], "left")
        return f.withColumns({
            "avg_am_l3m_st_qty": F.coalesce(F.col("_am"), F.lit(0.0)),
            "last_month_st_qty": F.coalesce(F.col("_lm"), F.lit(0.0)),
        }).withColumns({
            "avg_am_l3m_st_value": F.col("avg_am_l3m_st_qty") * F.col("price_for_store"),
            "last_month_st_value": F.col("last_month_st_qty") * F.col("price_for_store"),
            "avg_weekly_st_am_l3m_qty": dm.weekly(F.col("avg_am_l3m_st_qty")),
            "avg_weekly_st_lm_qty": dm.weekly(F.col("last_month_st_qty")),
        }).withColumns({
            "avg_weekly_st_am_l3m_val": F.col("avg_weekly_st_am_l3m_qty") * F.col("price_for_store"),
            "avg_weekly_st_lm_val": F.col("avg_weekly_st_lm_qty") * F.col("price_for_store"),
        }).drop("_am", "_lm")

    def with_stock(self, frame: DataFrame) -> DataFrame:
        """Stock after subtracting launch-brand sales since the snapshot, and
        the snapshot date used (own, else the national latest), added to any
        frame with the grid's keys and prices."""
        pos = self.position.select(F.col("distributor").alias("_dk"), F.col("sku").alias("_sk"),
                                   F.col("current_stock_qty").alias("_on"),
                                   F.col("in_transit_stock_qty").alias("_it"))
        since = self.since.select(F.col("distributor").alias("_dk"), F.col("sku").alias("_sk"),
                                  F.col("st_since_stock_date").alias("_st"))
        dates = self.stock_dates.select(F.col("distributor").alias("_dk"), F.col("current_stock_date").alias("_own"))
        national = tr.national_stock_date(self.stock_dates)
        f = (
            frame.join(pos, ["_dk", "_sk"], "left")
            .join(since, ["_dk", "_sk"], "left")
            .join(dates, "_dk", "left")
            .crossJoin(F.broadcast(national))
        )
        c = F.col("price_for_distri")
        f = f.withColumns({
            "ori_current_stock_qty": F.coalesce(F.col("_on"), F.lit(0.0)),
            "in_transit_stock_qty": F.coalesce(F.col("_it"), F.lit(0.0)),
            "st_since_stock_date": F.coalesce(F.col("_st"), F.lit(0.0)),
            "used_stock_date": F.coalesce(F.col("_own"), F.col("national_stock_date")),
            "is_fallback": F.col("_own").isNull() & F.col("national_stock_date").isNotNull(),
        }).withColumns({
            "current_stock_qty": F.col("ori_current_stock_qty") - F.col("st_since_stock_date"),
            "stock_before_sales": F.col("ori_current_stock_qty") + F.col("in_transit_stock_qty"),
        }).withColumn("total_stock", F.col("current_stock_qty") + F.col("in_transit_stock_qty"))
        return f.withColumns({
            "ori_current_stock_value": F.col("ori_current_stock_qty") * c,
            "current_stock_value": F.col("current_stock_qty") * c,
            "in_transit_stock_value": F.col("in_transit_stock_qty") * c,
            "total_stock_value": F.col("total_stock") * c,
        }).drop("_on", "_it", "_st", "_own", "national_stock_date")

    @cached_property
    def stock_frame(self) -> DataFrame:
        """The grid with status, demand, stock and cover, written once."""
        return materialize(rp.weeks_of_inventory(self.with_stock(self.demand_frame)), "national_stock_frame")

    @cached_property
    def buffer_frame(self) -> DataFrame:
        """Base buffers, the month-end projection (LM), and the LM gap buffer."""
        f = rp.base_buffer(self.stock_frame)
        f = rp.month_end_projection(f, F.lit(self.policy.month_end), bases=("lm",))
        f = f.withColumn("expected_consumption_to_month_end", F.col("expected_consumption_to_month_end_lm"))
        return rp.gap_buffer(f, bases=("lm",))

    @cached_property
    def grid_groups(self) -> DataFrame:
        return self.grid.select("distributor_code", F.col("_bk").alias("brand"), "_dk").distinct()

    @cached_property
    def brand_targets(self) -> DataFrame:
        return tg.brand_targets(self.grid_groups, self.inputs.targets, self.policy)

    @cached_property
    def po_value(self) -> DataFrame:
        return tg.po_value_mtd(self.inputs.po_tracking_mtd, self.inputs.products)

    @cached_property
    def target_remaining(self) -> DataFrame:
        return tg.target_remaining(self.brand_targets, self.po_value)

    @cached_property
    def allocation_frame(self) -> DataFrame:
        """Buffer values, group totals and cover, headroom, target top-up and
        pack rounding."""
        tr_ = self.target_remaining.select("distributor_code", F.col("brand").alias("_bk"), "target_remaining")
        f = self.buffer_frame.join(tr_, ["distributor_code", "_bk"], "left")
        f = rp.buffer_totals(f)
        f = rp.group_weeks_of_inventory(f)
        f = rp.headroom(f, self.policy.headroom_tiers, self.policy.headroom_extra_weeks)
        f = rp.allocate_target_gap(f, self.policy.overstock_weeks)
        return rp.round_to_pack(f, self.policy.max_pack)

    # ---- launch quota ---------------------------------------------------
    @cached_property
    def contribution(self) -> DataFrame:
        # A report has written the stock frame by now; its demand is read instead of summing all sales again.
        frame = self.stock_frame if "stock_frame" in self.__dict__ else self.demand_frame
        g = frame.select("region", "distributor", "brand", F.col("last_month_st_qty").alias("m"))
        return ln.contribution_share(g, self.policy.launch_brand)

    @cached_property
    def split(self) -> DataFrame:
        return ln.split_launch_quota(self.inputs.launch_quota, self.contribution, self.policy.launch)

    @cached_property
    def launch_orders(self) -> DataFrame:
        return ln.launch_orders(self.inputs.po_tracking_mtd, self.policy.launch_excluded_skus,
                                self.policy.launch_release)

    @cached_property
    def rebalanced(self) -> DataFrame:
        return ln.rebalance_quota(self.split, self.launch_orders)

    @cached_property
    def final_frame(self) -> DataFrame:
        f = rp.apply_launch_override(self.allocation_frame, self.rebalanced)
        f = rp.post_order_cover(f)
        f = rp.month_end_cover_floored(f)
        return rp.sell_through_potential(f)

    def report(self) -> DataFrame:
        return self.final_frame.select(*REPORT_COLUMNS).orderBy(*SORT)
