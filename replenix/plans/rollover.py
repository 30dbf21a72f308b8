"""The national order plan for two dates, and what changes between them.

Only the date rules differ between the two plans, so they share one reading
of the facts. Sales are summed by day, distributor and SKU once; both plans
read that small table in place of the raw sales. Stock, orders in transit and
order totals do not depend on the date and are computed for both together.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenix.functions import norm_key
from replenix.plans.national import NationalPlan
from replenix.policy import Policy
from replenix.session import materialize
from replenix.sources import Inputs

# Parts of the plan that are the same on every date, small once aggregated.
SHARED = ("stock_dates", "position", "po_value", "launch_orders")


def daily_sales(sales: DataFrame, stock_dates: DataFrame, policies: list[Policy]) -> DataFrame:
    """Sales by day with the columns of the raw table, from the first day that
    a demand window or a stock snapshot needs to the last one of any plan."""
    start = min(p.recent[0] for p in policies)
    end = max(d for p in policies for d in (p.as_of, p.recent[1]))
    snapshot = stock_dates.agg(F.min("current_stock_date")).scalar()
    day = F.col("calendar_date")
    return (
        sales.where((day <= F.lit(end)) & (day >= F.least(F.lit(start), snapshot)))
        .groupBy(norm_key("distributor_name").alias("distributor_name"), norm_key("product_id").alias("product_id"),
                 norm_key("brand").alias("brand"), "calendar_date")
        .agg(F.sum("quantity").alias("quantity"))
    )


def plans_for(inputs: Inputs, policies: list[Policy]) -> list[NationalPlan]:
    """One national plan per policy over the same facts. The policies may
    differ in their dates only."""
    raw = NationalPlan(inputs, policies[0])
    shared = {name: materialize(getattr(raw, name), name) for name in SHARED}
    sales = materialize(daily_sales(inputs.sell_through, shared["stock_dates"], policies), "daily_sales")
    plans = []
    for policy in policies:
        plan = NationalPlan(inputs.replacing(sell_through=sales), policy)
        plan.__dict__.update(shared)
        plans.append(plan)
    return plans


def roll_over(inputs: Inputs, policy: Policy, next_as_of: date) -> DataFrame:
    """Suggested order quantities on `policy.as_of` and on `next_as_of`, and
    the change in pieces and at distributor price, NULL without a price."""
    now, then = plans_for(inputs, [policy, replace(policy, as_of=next_as_of)])
    quantity = F.col("buffer_plan_by_lm_qty_adj")
    a = now.final_frame.select("distributor_code", "sku", "price_for_distri", quantity.alias("qty_now"))
    b = then.final_frame.select("distributor_code", "sku", quantity.alias("qty_next"))
    change = F.col("qty_next") - F.col("qty_now")
    return a.join(b, ["distributor_code", "sku"]).select(
        "distributor_code", "sku", "qty_now", "qty_next", change.alias("qty_change"),
        (change * F.col("price_for_distri")).alias("val_change"))
