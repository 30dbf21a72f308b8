"""Regional purchase-order suggestion for one brand and a few regions.

Same grid and demand machinery as the national plan, with the regional
settings: branches are ranked into assortment tiers by demand (across all
their brands, before any brand filter), the cover target comes from the tier,
stock comes from the stock report's own tags, the projection runs to the end
of the snapshot's month on both bases, quantities are rounded up to whole
units, and the launch quota remaining is floored per distributor and region.
The region and brand filter is applied last, after ranking.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenix.functions import norm_key
from replenix.operators import demand as dm
from replenix.operators import launch as ln
from replenix.operators import replenish as rp
from replenix.operators import stock as st
from replenix.operators import transit as tr
from replenix.operators.grid import distributor_product_grid, sku_policy_for_grid, with_keys
from replenix.policy import REGIONAL, Policy
from replenix.session import materialize
from replenix.sources import Inputs

REPORT_COLUMNS = [
    "region", "distributor_company", "distributor_code", "distributor", "distributor_brand", "brand", "sku",
    "product_name", "category", "assortment", "woi_standard", "moq", "rank", "supply_control_status_gt",
    "price_for_distri", "price_for_store", "avg_am_l3m_st_qty", "avg_am_l3m_st_value", "avg_weekly_st_am_l3m_qty",
    "avg_weekly_st_am_l3m_val", "current_stock_qty", "current_stock_value", "in_transit_stock_qty",
    "in_transit_stock_value", "total_stock", "total_stock_value", "current_woi_by_am_l3m",
    "buffer_plan_by_am_l3m_qty_adj", "buffer_plan_by_am_l3m_val_adj", "woi_after_buffer_plan_by_am_l3m",
    "expected_consumption_to_month_end_l3m", "woi_end_of_month_by_l3m", "remaining_allocation_qty_region",
]

SORT = ["region", "distributor_company", "distributor", "sku"]


def assign_tiers(frame: DataFrame, tiers, other, demand: str = "avg_am_l3m_st_qty") -> DataFrame:
    """Rank each branch's SKUs by demand (descending, ties by SKU) into tiers,
    and set the tier's cover weeks plus lead time as the target. The window
    is partitioned by branch: at most one catalogue per partition."""
    w = Window.partitionBy(F.upper(F.col("distributor"))).orderBy(F.col(demand).desc(), F.col("sku"))
    rank = F.row_number().over(w).cast("bigint")
    tier = None
    weeks = None
    upper = 0
    for name, size, wk in tiers:
        upper += size
        cond = F.col("assortment_rank") <= upper
        tier = F.when(cond, F.lit(name)) if tier is None else tier.when(cond, F.lit(name))
        weeks = F.when(cond, F.lit(wk)) if weeks is None else weeks.when(cond, F.lit(wk))
    return (
        frame.withColumn("assortment_rank", rank)
        .withColumns({"assortment": tier.otherwise(F.lit(other[0])),
                      "tier_weeks": weeks.otherwise(F.lit(other[1]))})
        .withColumn("woi_standard", F.col("tier_weeks") + F.coalesce(F.col("lead_time_week"), F.lit(0.0)))
    )


class RegionalPlan:
    def __init__(self, inputs: Inputs, policy: Policy = REGIONAL):
        self.inputs = inputs
        self.policy = policy

    @cached_property
    def grid(self) -> DataFrame:
        g = distributor_product_grid(self.inputs.distributors, self.inputs.products, self.policy.brand_codes)
        return with_keys(g).withColumn("_bk", norm_key("brand"))

    @cached_property
    def sales(self) -> DataFrame:
        return dm.remap_distributors(self.inputs.sell_through, self.policy.successors)

    @cached_property
    def demand(self) -> DataFrame:
        """Both demand bases from one aggregation of sales."""
        return dm.regional_bases(self.sales, self.policy.recent, self.policy.prior)

    @cached_property
    def stock(self) -> DataFrame:
        return st.tagged_stock_position(self.inputs.stock)

    @cached_property
    def stock_dates(self) -> DataFrame:
        return tr.latest_stock_date(self.inputs.stock)

    @cached_property
    def demand_frame(self) -> DataFrame:
        d = self.demand.select(F.col("distributor_name").alias("_dk"), F.col("sku").alias("_sk"),
                               F.col("avg_am_qty").alias("_am"), F.col("last_month_qty").alias("_lm"))
        f = sku_policy_for_grid(self.grid, self.inputs.sku_policy, self.policy.blocked_statuses,
                                self.policy.missing_status)
        f = f.join(d, ["_dk", "_sk"], "left")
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

    @cached_property
    def tiered_frame(self) -> DataFrame:
        return assign_tiers(self.demand_frame, self.policy.tiers, self.policy.other_tier)

    @cached_property
    def stock_frame(self) -> DataFrame:
        s = self.stock.select(F.col("distributor").alias("_dk"), F.col("sku").alias("_sk"),
                              F.col("current_stock_qty").alias("_on"), F.col("in_transit_stock_qty").alias("_it"),
                              F.col("total_stock").alias("_tot"))
        c = F.col("price_for_distri")
        f = self.tiered_frame.join(s, ["_dk", "_sk"], "left").withColumns({
            "current_stock_qty": F.coalesce(F.col("_on"), F.lit(0.0)),
            "in_transit_stock_qty": F.coalesce(F.col("_it"), F.lit(0.0)),
            "total_stock": F.coalesce(F.col("_tot"), F.lit(0.0)),
        }).withColumns({
            "current_stock_value": F.col("current_stock_qty") * c,
            "in_transit_stock_value": F.col("in_transit_stock_qty") * c,
            "total_stock_value": F.col("total_stock") * c,
        }).drop("_on", "_it", "_tot")
        return materialize(rp.weeks_of_inventory(f), "regional_stock_frame")

    @cached_property
    def projection_frame(self) -> DataFrame:
        """Base buffers, projection to the end of the snapshot's month on both
        bases, and gap buffers on both bases."""
        dates = self.stock_dates.select(F.col("distributor").alias("_dk"), F.col("current_stock_date").alias("_own"))
        national = tr.national_stock_date(self.stock_dates)
        f = rp.base_buffer(self.stock_frame)
        f = (f.join(dates, "_dk", "left").crossJoin(F.broadcast(national))
             .withColumn("used_stock_date", F.coalesce(F.col("_own"), F.col("national_stock_date")))
             .drop("_own", "national_stock_date"))
        f = rp.month_end_projection(f, F.last_day(F.col("used_stock_date")), bases=("am_l3m", "lm"),
                                    stock0="total_stock")
        return rp.gap_buffer(f, bases=("am_l3m", "lm"))

    @cached_property
    def rounded_frame(self) -> DataFrame:
        return rp.round_to_unit(self.projection_frame, self.policy.max_pack)

    @cached_property
    def contribution(self) -> DataFrame:
        # Demand is all that shares need: the stock frame serves only where a report has written it.
        frame = self.stock_frame if "stock_frame" in self.__dict__ else self.demand_frame
        g = frame.select("region", "distributor", "brand", F.col("last_month_st_qty").alias("m"))
        return ln.contribution_share(g, self.policy.launch_brand)

    @cached_property
    def split(self) -> DataFrame:
        return ln.split_launch_quota(self.inputs.launch_quota, self.contribution, self.policy.launch)

    @cached_property
    def remaining(self) -> DataFrame:
        return ln.remaining_quota(self.split, self.inputs.po_tracking_mtd)

    @cached_property
    def final_frame(self) -> DataFrame:
        f = rp.apply_launch_override(self.rounded_frame, self.remaining)
        f = rp.post_order_cover(f)
        f = rp.month_end_cover_gated(f)
        return rp.sell_through_potential(f)

    def report(self) -> DataFrame:
        f = self.final_frame
        regions = self.policy.report_regions
        if regions:
            cond = None
            for r in regions:
                c = norm_key("region").contains(r)
                cond = c if cond is None else (cond | c)
            f = f.where(cond)
        if self.policy.report_brand:
            f = f.where(norm_key("brand") == self.policy.report_brand)
        return f.withColumn("expected_consumption_to_month_end_l3m",
                            F.col("expected_consumption_to_month_end_am_l3m")) \
            .select(*REPORT_COLUMNS).orderBy(*SORT)
