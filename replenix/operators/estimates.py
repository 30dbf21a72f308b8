"""Approximate aggregates and a demand forecast.

The approximate aggregates use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles): partial sketches
are built on the map side and merged after the shuffle, so a group's rows are
never collected in one place, however large the group.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenix.functions import month_start, norm_key
from replenix.operators.demand import in_window
from replenix.policy import add_months


def approx_active_skus(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct SKUs sold per distributor and month."""
    return (
        sales.where(F.col("calendar_date").isNotNull() & F.col("quantity").isNotNull())
        .groupBy(norm_key("distributor_name").alias("distributor_name"), month_start("calendar_date").alias("month"))
        .agg(F.approx_count_distinct(norm_key("product_id"), rsd).alias("approx_skus"))
    )


def approx_quantity_quantiles(sales: DataFrame, window: tuple[date, date], accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate median and 90th percentile of sale quantity
    per SKU; rank error at most 1 / accuracy."""
    q = F.percentile_approx("quantity", [0.5, 0.9], accuracy)
    return (
        sales.where(in_window(window) & F.col("quantity").isNotNull())
        .groupBy(norm_key("product_id").alias("sku"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("sku", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


# Candidate forecasts of a month from the nets of the months before it
# (m1 = the month before, m2 two months before, ...).
def _candidates(m: list[Column]) -> dict[str, Column]:
    m1, m2, m3, m4, m5, m6 = m[:6]
    mean3 = (m1 + m2 + m3) / 3.0
    mean6 = (m1 + m2 + m3 + m4 + m5 + m6) / 6.0
    return {
        "mean3": mean3,
        "last": m1,
        "weighted3": 0.5 * m1 + 0.3 * m2 + 0.2 * m3,
        "mean6": mean6,
        "blend36": 0.5 * mean3 + 0.5 * mean6,
        "median3": F.greatest(F.least(m1, m2), F.least(F.greatest(m1, m2), m3)),
        "shrunk_mean3": 0.9 * mean3,
        "shrunk_weighted3": 0.9 * (0.5 * m1 + 0.3 * m2 + 0.2 * m3),
    }


def demand_forecast(sales: DataFrame, target_month: date, history_start: date) -> DataFrame:
    """Forecast each pair's net for `target_month` from the months before it.

    The monthly nets are pivoted to one row per pair (a fixed list of
    months, so one aggregation). Several simple forecasters are back-tested
    on the last two learnable months (each predicted from the months before
    it), the one with the lowest total absolute error over all pairs is
    chosen, and it predicts the target month. Only a handful of error totals
    reach the driver. Pairs are those with a net row in the three months
    before the target.
    """
    last_learn = add_months(target_month, -1)
    months = []
    m = history_start
    while m <= last_learn:
        months.append(m)
        m = add_months(m, 1)
    idx = {mm: i for i, mm in enumerate(months)}
    rows = sales.where(F.col("calendar_date").isNotNull() & F.col("quantity").isNotNull()
                       & (F.col("calendar_date") >= F.lit(history_start))
                       & (F.col("calendar_date") < F.lit(target_month)))
    wide = (
        rows.groupBy(norm_key("distributor_name").alias("distributor_name"), norm_key("product_id").alias("sku"))
        .agg(*[F.sum(F.when(month_start("calendar_date") == F.lit(mm), F.col("quantity"))).alias(f"_m{idx[mm]}")
               for mm in months])
    )
    n = len(months)
    net = [F.coalesce(F.col(f"_m{i}"), F.lit(0.0)) for i in range(n)]

    def history(before: int) -> list[Column]:
        h = [net[before - k] if before - k >= 0 else F.lit(0.0) for k in range(1, 7)]
        return h

    recent = F.col(f"_m{n - 1}").isNotNull() | F.col(f"_m{n - 2}").isNotNull() | F.col(f"_m{n - 3}").isNotNull()
    names = list(_candidates(history(n)).keys())
    errs = []
    for back in (n - 1, n - 2):
        cands = _candidates(history(back))
        errs.extend(F.sum(F.abs(net[back] - cands[k])).alias(f"{k}__{back}") for k in names)
    totals = wide.agg(*errs).first().asDict()
    score = {k: sum(totals[f"{k}__{b}"] or 0.0 for b in (n - 1, n - 2)) for k in names}
    best = min(names, key=lambda k: (score[k], k != "mean3"))
    return wide.where(recent).select("distributor_name", "sku", _candidates(history(n))[best].alias("forecast_qty"))
