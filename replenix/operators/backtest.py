"""How well the plans' demand bases would have predicted past months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenix.functions import month_start, norm_key, safe_div
from replenix.policy import add_months

HISTORY = 6  # months before the forecast one: three recent, three prior


def months_for(first: date, last: date) -> list[date]:
    """The months `first` to `last` and the history that their forecasts need."""
    months, month = [], add_months(first, -HISTORY)
    while month <= last:
        months.append(month)
        month = add_months(month, 1)
    return months


def month_in(months: list[date]) -> Column:
    """First day of calendar_date's month, NULL outside `months`."""
    day = F.col("calendar_date")
    inside = (day >= F.lit(months[0])) & (day < F.lit(add_months(months[-1], 1)))
    return F.when(inside, month_start(day))


def _forecasts(nets: Column, i: int) -> list[Column]:
    """Forecasts of month `i` of the array `nets` on each basis, where NULL is
    a month without sales rows."""
    recent, prior = F.slice(nets, i - 2, 3), F.slice(nets, i - 5, 3)
    total = F.aggregate(recent, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
    active = F.size(F.filter(recent, lambda x: x != 0))
    peak = F.coalesce(F.nullif(F.array_max(recent), F.lit(0.0)), F.array_max(prior), F.lit(0.0))
    return [F.coalesce(safe_div(total, active), F.lit(0.0)).alias("am"), (total / F.lit(3.0)).alias("lm"),
            peak.alias("peak")]


def demand_basis_errors(counts: DataFrame, products: DataFrame, months: list[date]) -> DataFrame:
    """Forecast errors per month and brand of the active-month average, the
    three-month total / 3, and the peak month with its fallback.

    `counts` has distributor_name, sku, period (a month), quantity and n.
    One aggregation lines up each pair's months, and all forecasts are made
    within that row, so every net serves each month that needs it without
    being sent again. An error is the sum of absolute deviations over that of
    absolute sales, NULL without sales.
    """
    net = [F.sum(F.when(F.col("period") == F.lit(m), F.col("quantity") * F.col("n"))) for m in months]
    nets = F.col("nets")
    pairs = counts.groupBy("distributor_name", "sku").agg(F.array(*net).alias("nets"))
    made = [F.struct(F.lit(m).alias("month"), F.slice(nets, i - HISTORY + 1, HISTORY + 1).alias("seen"),
                     F.coalesce(nets[i], F.lit(0.0)).alias("net"), *_forecasts(nets, i))
            for i, m in enumerate(months) if i >= HISTORY]
    brands = products.groupBy(norm_key("sku").alias("sku")).agg(F.min(norm_key("brand")).alias("brand"))
    rows = (
        pairs.select("sku", F.explode(F.array(*made)).alias("f")).select("sku", "f.*")
        .where(F.exists("seen", lambda x: x.isNotNull()))
        .join(brands, "sku", "left")
    )
    scale = F.sum(F.abs("net"))
    return rows.groupBy("month", "brand").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("net").alias("actual_qty"),
        *[safe_div(F.sum(F.abs(F.col(b) - F.col("net"))), scale).alias(f"{b}_error") for b in ("am", "lm", "peak")])
