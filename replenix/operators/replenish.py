"""Cover and order-quantity formulas, written once per demand basis.

A basis `b` is `am_l3m` (active-month average) or `lm` (the plan's last-month
basis). Column names follow `<measure>_by_<b>` as in the reports. Every
function adds columns to a per (distributor, SKU) frame; the group-level steps
use windows partitioned by (distributor_code, brand), whose partitions are
bounded by the size of one brand's catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenix.functions import ceil6, norm_key, round6, safe_div, strict_greatest, strict_least

BASES = ("am_l3m", "lm")


def w_col(b: str) -> Column:
    return F.col(f"avg_weekly_st_{b}_qty")


def weeks_of_inventory(frame: DataFrame, stock: str = "total_stock") -> DataFrame:
    """Cover S / w per basis; 0 when weekly demand is 0."""
    return frame.withColumns({
        f"current_woi_by_{b}": F.when(w_col(b) == 0, F.lit(0.0)).otherwise(safe_div(F.col(stock), w_col(b)))
        for b in BASES
    })


def base_buffer(frame: DataFrame, target: str = "woi_standard", stock: str = "total_stock") -> DataFrame:
    """Quantity lifting cover to the target W: 0 when blocked, already covered,
    W NULL or 0, or no demand; else ceil(w·W - max(S, 0)) when positive."""
    W = F.col(target)
    out = {}
    for b in BASES:
        w = w_col(b)
        x = F.round(w * W - strict_greatest(F.col(stock), F.lit(0.0)), 6)
        zero = (F.col("blocked") | (F.col(f"current_woi_by_{b}") >= W) | W.isNull() | (W == 0) | (w == 0))
        out[f"base_buffer_by_{b}_qty"] = F.coalesce(
            F.when(zero, F.lit(0.0)).when(x > 0, F.ceil(x).cast("double")), F.lit(0.0))
    return frame.withColumns(out)


def month_end_projection(frame: DataFrame, month_end: Column, bases=("lm",), stock0: str = "stock_before_sales",
                         target: str = "woi_standard", demand: dict | None = None) -> DataFrame:
    """Stock projected to `month_end` from the stock date `used_stock_date`.

    days = max(month_end - date, 0); consumption = ceil(m / 30 × days);
    projected = S0 - consumption; required = w × coalesce(W, 0).
    """
    demand = demand or {"am_l3m": "avg_am_l3m_st_qty", "lm": "last_month_st_qty"}
    days = strict_greatest(F.datediff(month_end, F.col("used_stock_date")), F.lit(0))
    out = {"days_remaining": days.cast("bigint")}
    for b in bases:
        cons = ceil6(F.col(demand[b]) / F.lit(30.0) * F.col("days_remaining"))
        out[f"expected_consumption_to_month_end_{b}"] = cons
    frame = frame.withColumns(out)
    more = {}
    for b in bases:
        more[f"projected_stock_end_{b}"] = F.col(stock0) - F.col(f"expected_consumption_to_month_end_{b}")
        more[f"required_stock_{b}"] = w_col(b) * F.coalesce(F.col(target), F.lit(0.0))
    return frame.withColumns(more)


def gap_buffer(frame: DataFrame, bases=("lm",), target: str = "woi_standard") -> DataFrame:
    """Replace the base buffer of `bases` by max(required - projected, 0),
    unrounded; blocked SKUs get 0; without a target or demand the base
    buffer stays. Bases not listed keep their base buffer."""
    W = F.col(target)
    out = {}
    for b in BASES:
        base = F.col(f"base_buffer_by_{b}_qty")
        if b in bases:
            out[f"buffer_plan_by_{b}_qty"] = (
                F.when(F.col("blocked"), F.lit(0.0))
                .when(W.isNull() | (W == 0) | (F.coalesce(w_col(b), F.lit(0.0)) == 0), base)
                .otherwise(strict_greatest(F.col(f"required_stock_{b}") - F.col(f"projected_stock_end_{b}"),
                                           F.lit(0.0))))
        else:
            out[f"buffer_plan_by_{b}_qty"] = base
    return frame.withColumns(out)


def group_window() -> Window:
    return Window.partitionBy("distributor_code", "_bk")


def buffer_totals(frame: DataFrame) -> DataFrame:
    """Buffer value v = q·c per basis and its total per distributor × brand."""
    g = group_window()
    out = {f"buffer_plan_by_{b}_val": F.col(f"buffer_plan_by_{b}_qty") * F.col("price_for_distri") for b in BASES}
    frame = frame.withColumns(out)
    return frame.withColumns({
        "total_buffer_am_val": F.sum("buffer_plan_by_am_l3m_val").over(g),
        "total_buffer_lm_val": F.sum("buffer_plan_by_lm_val").over(g),
    })


def group_weeks_of_inventory(frame: DataFrame) -> DataFrame:
    """Pooled cover per distributor × brand: Σ total stock / Σ weekly demand."""
    g = group_window()
    return frame.withColumns({
        "dist_total_stock": F.sum("total_stock").over(g),
        **{f"dist_woi_{b}": safe_div(F.sum("total_stock").over(g), F.sum(w_col(b)).over(g)) for b in BASES},
    })


def headroom(frame: DataFrame, tiers: tuple[str, ...] | None, extra_weeks: float) -> DataFrame:
    """Extra value a top-tier SKU may take, up to `extra_weeks` above its
    target on the LM cover (for both bases); other SKUs get 0."""
    top = norm_key("assortment").isin(*tiers) if tiers is not None else F.lit(True)
    out = {}
    for b, short in (("am_l3m", "am"), ("lm", "lm")):
        h = strict_greatest(
            (F.col("woi_standard") + F.lit(extra_weeks) - F.col("current_woi_by_lm")) * w_col(b)
            * F.col("price_for_distri") - F.coalesce(F.col(f"buffer_plan_by_{b}_val"), F.lit(0.0)),
            F.lit(0.0))
        out[f"headroom_{short}"] = F.when(F.coalesce(top, F.lit(False)), h).otherwise(F.lit(0.0))
    return frame.withColumns(out)


def allocate_target_gap(frame: DataFrame, overstock_weeks: float) -> DataFrame:
    """Top up each buffer value toward the open target within its headroom.

    gap = target_remaining - Σv. Overstocked groups (pooled cover ≥ limit)
    get 0; if all headroom fits the gap, v + h; else the gap is spread by
    weekly demand over SKUs with headroom, each capped at its headroom. One
    pass: capped excess is not redistributed.
    """
    g = group_window()
    out = {}
    for b, short, total in (("am_l3m", "am", "total_buffer_am_val"), ("lm", "lm", "total_buffer_lm_val")):
        v = F.col(f"buffer_plan_by_{b}_val")
        h = F.col(f"headroom_{short}")
        w = w_col(b)
        H = F.sum(h).over(g)
        gap = F.col("target_remaining") - F.col(total)
        S = F.sum(F.when(h > 0, w)).over(g)
        share = F.coalesce(safe_div(strict_greatest(w * gap, F.lit(0.0)), S), F.lit(0.0))
        out[f"buffer_plan_by_{b}_val_aloc"] = (
            F.when(F.col(f"dist_woi_{b}") >= overstock_weeks, F.lit(0.0))
            .when(H < gap, v + h)
            .otherwise(v + strict_least(share, h)))
    return frame.withColumns(out)


def round_to_pack(frame: DataFrame, max_pack: int) -> DataFrame:
    """Whole inner packs: pack = inner_pcs, or 1 when NULL, 0 or above
    `max_pack`; q = pack × ceil(value / c / pack); 0 without a price."""
    pack = F.when(F.col("inner_pcs").isNull() | (F.col("inner_pcs") == 0) | (F.col("inner_pcs") > max_pack),
                  F.lit(1)).otherwise(F.col("inner_pcs")).cast("bigint")
    frame = frame.withColumn("inner_pcs_adj", pack)
    c = F.col("price_for_distri")
    out = {}
    for b in BASES:
        val = F.col(f"buffer_plan_by_{b}_val_aloc")
        out[f"buffer_plan_by_{b}_qty_adj"] = F.when(c.isNull() | (c == 0) | val.isNull(), F.lit(0.0)).otherwise(
            F.col("inner_pcs_adj") * ceil6(val / c / F.col("inner_pcs_adj")))
    return frame.withColumns(out)


def round_to_unit(frame: DataFrame, max_pack: int) -> DataFrame:
    """Whole units: q = ceil(buffer); the pack size is computed, not applied."""
    pack = F.when(F.col("inner_pcs").isNull() | (F.col("inner_pcs") == 0) | (F.col("inner_pcs") > max_pack),
                  F.lit(1)).otherwise(F.col("inner_pcs")).cast("bigint")
    return frame.withColumn("inner_pcs_adj", pack).withColumns({
        f"buffer_plan_by_{b}_qty_adj": ceil6(F.col(f"buffer_plan_by_{b}_qty")) for b in BASES
    })


def apply_launch_override(frame: DataFrame, remaining: DataFrame) -> DataFrame:
    """LM quantity of launch SKUs becomes the open launch quota (0 if blocked,
    unchanged where no quota row matches); the regional remainder is attached."""
    rem = remaining.select(F.col("region").alias("_rk"), F.col("sku").alias("_sk"), F.col("distributor").alias("_dk"),
                           F.col("remaining_allocation_qty").alias("_rq"), "remaining_allocation_qty_region")
    joined = frame.withColumn("_rk", norm_key("region")).join(rem, ["_rk", "_sk", "_dk"], "left")
    return (
        joined.withColumn("buffer_plan_by_lm_qty_adj",
                          F.when(F.col("blocked"), F.lit(0.0))
                          .otherwise(F.coalesce(F.col("_rq"), F.col("buffer_plan_by_lm_qty_adj"))))
        .drop("_rq", "_rk")
    )


def post_order_cover(frame: DataFrame) -> DataFrame:
    """Order value q·c and cover after the order arrives, (S + q) / w, else 0."""
    out = {}
    for b in BASES:
        q = F.col(f"buffer_plan_by_{b}_qty_adj")
        out[f"buffer_plan_by_{b}_val_adj"] = q * F.col("price_for_distri")
        out[f"woi_after_buffer_plan_by_{b}"] = F.coalesce(safe_div(F.col("total_stock") + q, w_col(b)), F.lit(0.0))
    return frame.withColumns(out)


def month_end_cover_floored(frame: DataFrame) -> DataFrame:
    """max(S + q - consumption, 0) / w on the LM basis; 0 when w is 0 or NULL."""
    s = strict_greatest(F.col("total_stock") + F.col("buffer_plan_by_lm_qty_adj")
                        - F.col("expected_consumption_to_month_end_lm"), F.lit(0.0))
    return frame.withColumn("woi_end_of_month_by_lm", F.coalesce(safe_div(s, w_col("lm")), F.lit(0.0)))


def month_end_cover_gated(frame: DataFrame) -> DataFrame:
    """(S + q - consumption) / w on the AM basis, unfloored, and 0 whenever
    the LM quantity is 0."""
    s = F.col("total_stock") + F.col("buffer_plan_by_am_l3m_qty_adj") - F.col("expected_consumption_to_month_end_am_l3m")
    return frame.withColumn(
        "woi_end_of_month_by_l3m",
        F.when(F.col("buffer_plan_by_lm_qty_adj") == 0, F.lit(0.0))
        .otherwise(F.coalesce(safe_div(s, w_col("am_l3m")), F.lit(0.0))))


def sell_through_potential(frame: DataFrame) -> DataFrame:
    """Units (and store value) by which post-order stock exceeds the target:
    round((cover - W) × w) when cover > W, else 0."""
    out = {}
    for b in BASES:
        cover = safe_div(F.col(f"buffer_plan_by_{b}_qty_adj") + F.col("total_stock"), w_col(b))
        out[f"st_potential_by_{b}_qty"] = F.when(cover > F.col("woi_standard"),
                                                 round6((cover - F.col("woi_standard")) * w_col(b))) \
            .otherwise(F.lit(0.0))
    frame = frame.withColumns(out)
    return frame.withColumns({f"st_potential_by_{b}_val": F.col(f"st_potential_by_{b}_qty") * F.col("price_for_store")
                              for b in BASES})
