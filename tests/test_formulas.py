"""Worked cases of the planning formulas on small frames built here.

Each case is computed by hand from the rule it tests; NULLs, ties and
thresholds are included on purpose.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from replenix.functions import base_customer_order_no, ceil6, effective_qty, norm_key, parse_decimal, parse_ymd
from replenix.operators import demand as dm
from replenix.operators import launch as ln
from replenix.operators import replenish as rp
from replenix.operators import stock as st
from replenix.operators import transit as tr
from replenix.plans.regional import assign_tiers
from replenix.policy import NATIONAL, TIERS, OTHER_TIER


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_key_normalisation_and_parsing(spark):
    df = spark.createDataFrame([("  kvx-101\t ", "2025-11-3", " 1.5 "), ("A B", "03/11/2025", "2wk"),
                                (None, "2025-02-30", "TBD")], "k string, d string, l string")
    got = rows(df.select(norm_key("k").alias("k"), parse_ymd("d").alias("d"), parse_decimal("l").alias("l")),
               "k", "d", "l")
    assert got == [("KVX-101", date(2025, 11, 3), 1.5), ("A B", None, None), (None, None, None)]


def test_reservation_suffix(spark):
    df = spark.createDataFrame([("X_RES",), ("X_RES1",), ("X_RES12",), ("X",)], "c string")
    assert rows(df.select(base_customer_order_no("c").alias("b")), "b") == [("X",), ("X",), ("X_RES12",), ("X",)]


def test_effective_quantity(spark):
    df = spark.createDataFrame([(0.0, None, 7.0, 10.0), (None, None, None, None), (0.0, 0.0, 0.0, 4.0)],
                               "outbound_qty double, prepare_qty double, delivery_notice_qty double, order_qty double")
    assert rows(df.select(effective_qty().alias("q")), "q") == [(7.0,), (None,), (4.0,)]


def test_rounding_guard(spark):
    df = spark.createDataFrame([(6.0,)], "m double")
    # 6 / 30 * 7 * 5 is 7.000000000000001 in doubles; the guard keeps it at 7.
    assert rows(df.select(ceil6(F.col("m") / 30 * 7 * 5).alias("q")), "q") == [(7.0,)]


def test_active_and_calendar_month_averages(spark):
    monthly = spark.createDataFrame(
        [("D", "A", date(2025, 8, 1), 30.0), ("D", "A", date(2025, 9, 1), 0.0), ("D", "A", date(2025, 10, 1), 60.0),
         ("D", "B", date(2025, 8, 1), 10.0), ("D", "B", date(2025, 9, 1), -10.0),
         ("D", "C", date(2025, 8, 1), None)],
        "distributor_name string, sku string, month date, monthly_qty double")
    am = {r.sku: (r.active_months, r.avg_am_qty) for r in dm.active_month_average(monthly).collect()}
    assert am == {"A": (2, 45.0), "B": (2, 0.0), "C": (0, 0.0)}
    cal = {r.sku: r.last_month_qty for r in dm.calendar_month_average(monthly).collect()}
    assert cal == {"A": 30.0, "B": 0.0, "C": 0.0}


def test_peak_with_fallback(spark):
    peaks = spark.createDataFrame([("D", "A", 0.0, 40.0), ("D", "B", -5.0, 40.0), ("D", "C", None, None)],
                                  "distributor_name string, sku string, recent_peak double, prior_peak double")
    got = {r.sku: r.last_month_qty for r in dm.peak_with_fallback(peaks).collect()}
    assert got == {"A": 40.0, "B": -5.0, "C": None}
    floored = {r.sku: r.last_month_qty for r in dm.peak_with_fallback(peaks, floor_zero=True).collect()}
    assert floored["B"] == 0.0


def test_branch_succession_is_one_hop(spark):
    sales = spark.createDataFrame([(" a ", "x", None, None, 1.0), ("B", "x", None, None, 1.0)],
                                  "distributor_name string, product_id string, brand string, calendar_date date, "
                                  "quantity double")
    got = rows(dm.remap_distributors(sales, (("A", "B"), ("B", "C"))), "distributor_name")
    assert got == [("B",), ("C",)]


def test_tagged_stock_total_sums_every_tag(spark):
    stock = spark.createDataFrame([("D", "S", "CURRENT STOCK", "2025-11-3", 10.0), ("D", "S", "in transit", None, 5.0),
                                   ("D", "S", "DAMAGED", None, 2.0), ("D", "S", "DAMAGED", "n/a", 100.0)],
                                  "distributor string, prod_id string, tagging string, date string, stock double")
    got = rows(st.tagged_stock_position(stock), "current_stock_qty", "in_transit_stock_qty", "total_stock")
    assert got == [(10.0, 5.0, 17.0)]


def test_open_order_feed_rules(spark):
    schema = ("order_no string, customer_order_no string, sku string, distributor_name string, region string, "
              "brand string, sales_order_type string, order_date date, sign_off_time timestamp, order_qty double, "
              "delivery_notice_qty double, prepare_qty double, outbound_qty double")
    from datetime import datetime
    on_date = datetime(2025, 11, 10, 12, 0)
    # One line signed off on the snapshot date, one unsigned previous-month line.
    lines = [("O1", "C1", "S", "D", "R", "B", "GT Direct Purchase", date(2025, 10, 5), on_date, 5.0, None, None, None),
             ("O2", "C2", "S", "D", "R", "B", "gt direct purchase ", date(2025, 10, 6), None, 3.0, None, None, None)]
    feed = spark.createDataFrame(lines, schema)
    dates = spark.createDataFrame([("D", date(2025, 11, 10))], "distributor string, current_stock_date date")
    feeds = [(feed, t, p, n) for n, t, p in
             (("a", "t1", 1), ("b", "t2", 2), ("c", "t3", 3), ("d", "t4", 4), ("e", "t5", 5))]
    got = sorted(rows(tr.open_order_lines(feeds, dates, NATIONAL), "order_no", "source_priority"))
    assert got == [("O1", 1), ("O1", 2), ("O1", 3), ("O1", 4), ("O1", 5), ("O2", 1), ("O2", 5)]


def test_dedupe_keeps_lowest_priority_and_is_idempotent(spark):
    df = spark.createDataFrame([("O", "X", "s", 2), ("O", "X_RES1", "S", 1), ("O", "X_RES12", "S", 3)],
                               "order_no string, customer_order_no string, sku string, source_priority bigint")
    once = tr.dedupe_by_priority(df)
    assert sorted(rows(once, "customer_order_no")) == [("X_RES1",), ("X_RES12",)]
    twice = tr.dedupe_by_priority(once)
    assert sorted(rows(twice, "customer_order_no")) == sorted(rows(once, "customer_order_no"))


def _frame(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_base_buffer_cases(spark):
    w = 60.0 / 30 * 7
    f = _frame(spark, [(w, w, 4.0, s, False) for s in (20.0, -5.0, 56.0)] + [(6.0 / 30 * 7,) * 2 + (5.0, 0.0, False)],
               "avg_weekly_st_am_l3m_qty double, avg_weekly_st_lm_qty double, woi_standard double, total_stock double, "
               "blocked boolean")
    got = rows(rp.base_buffer(rp.weeks_of_inventory(f)), "base_buffer_by_am_l3m_qty")
    assert got == [(36.0,), (56.0,), (0.0,), (7.0,)]


def test_month_end_projection_and_gap(spark):
    f = _frame(spark, [(60.0, 14.0, 4.0, 20.0, date(2025, 11, 20), False, 0.0)],
               "last_month_st_qty double, avg_weekly_st_lm_qty double, woi_standard double, stock_before_sales double, "
               "used_stock_date date, blocked boolean, base_buffer_by_lm_qty double")
    f = f.withColumns({"avg_weekly_st_am_l3m_qty": F.lit(14.0), "base_buffer_by_am_l3m_qty": F.lit(0.0)})
    p = rp.month_end_projection(f, F.lit(date(2025, 11, 30)), bases=("lm",))
    assert rows(p, "days_remaining", "expected_consumption_to_month_end_lm", "projected_stock_end_lm",
                "required_stock_lm") == [(10, 20.0, 0.0, 56.0)]
    assert rows(rp.gap_buffer(p), "buffer_plan_by_lm_qty") == [(56.0,)]


def test_headroom_case(spark):
    f = _frame(spark, [("Must Have SKU", 14.0, 14.0, 4.0, 2.0, 10.0, 280.0, 280.0)],
               "assortment string, avg_weekly_st_am_l3m_qty double, avg_weekly_st_lm_qty double, woi_standard double, "
               "current_woi_by_lm double, price_for_distri double, buffer_plan_by_am_l3m_val double, "
               "buffer_plan_by_lm_val double")
    assert rows(rp.headroom(f, ("MUST HAVE SKU", "BEST SELLING SKU"), 2.0), "headroom_am") == [(280.0,)]


@pytest.mark.parametrize("target,expected", [(400.0, [150.0, 150.0]), (1000.0, [600.0, 150.0]),
                                             (100.0, [100.0, 100.0]), (None, [100.0, 100.0])])
def test_allocate_target_gap(spark, target, expected):
    data = [("D", "B", "s1", 10.0, 100.0, 500.0, target, 1.0), ("D", "B", "s2", 30.0, 100.0, 50.0, target, 1.0)]
    f = spark.createDataFrame(data, "distributor_code string, _bk string, sku string, w double, v double, h double, "
                                    "target_remaining double, g double")
    f = f.select("distributor_code", "_bk", "sku", "target_remaining",
                 F.col("w").alias("avg_weekly_st_am_l3m_qty"), F.col("w").alias("avg_weekly_st_lm_qty"),
                 F.col("v").alias("buffer_plan_by_am_l3m_val"), F.col("v").alias("buffer_plan_by_lm_val"),
                 F.col("h").alias("headroom_am"), F.col("h").alias("headroom_lm"),
                 F.col("g").alias("dist_woi_am_l3m"), F.col("g").alias("dist_woi_lm"))
    f = f.withColumns({"total_buffer_am_val": F.lit(200.0), "total_buffer_lm_val": F.lit(200.0)})
    got = [r.buffer_plan_by_am_l3m_val_aloc for r in rp.allocate_target_gap(f, 24.0).orderBy("sku").collect()]
    assert got == expected


def test_allocate_skips_overstocked_group(spark):
    f = spark.createDataFrame([("D", "B", "s1", 400.0, 10.0, 100.0, 500.0, 24.0)],
                              "distributor_code string, _bk string, sku string, target_remaining double, w double, "
                              "v double, h double, g double")
    f = f.select("distributor_code", "_bk", "sku", "target_remaining",
                 F.col("w").alias("avg_weekly_st_am_l3m_qty"), F.col("w").alias("avg_weekly_st_lm_qty"),
                 F.col("v").alias("buffer_plan_by_am_l3m_val"), F.col("v").alias("buffer_plan_by_lm_val"),
                 F.col("h").alias("headroom_am"), F.col("h").alias("headroom_lm"),
                 F.col("g").alias("dist_woi_am_l3m"), F.col("g").alias("dist_woi_lm"),
                 F.lit(100.0).alias("total_buffer_am_val"), F.lit(100.0).alias("total_buffer_lm_val"))
    assert rows(rp.allocate_target_gap(f, 24.0), "buffer_plan_by_lm_val_aloc") == [(0.0,)]


def test_round_to_pack(spark):
    f = spark.createDataFrame([(250.0, 10.0, 12), (250.0, 10.0, 60), (250.0, 10.0, None), (250.0, 0.0, 12)],
                              "v double, price_for_distri double, inner_pcs bigint")
    f = f.withColumns({"buffer_plan_by_am_l3m_val_aloc": F.col("v"), "buffer_plan_by_lm_val_aloc": F.col("v")})
    got = rows(rp.round_to_pack(f, 50), "buffer_plan_by_am_l3m_qty_adj")
    assert got == [(36.0,), (25.0,), (25.0,), (0.0,)]


def _split(spark):
    return spark.createDataFrame([("R", "S", d, 100.0, None, q) for d, q in (("A", 50.0), ("B", 30.0), ("C", 20.0))],
                                 "region string, sku string, distributor string, allocation double, "
                                 "contrib_ratio double, allocation_per_dist double")


def test_rebalance_quota(spark):
    orders = spark.createDataFrame([("R", d, "S", q) for d, q in (("A", 10.0), ("B", 10.0), ("C", 35.0))],
                                   "region string, distributor_name string, sku string, order_qty double")
    got = {r.distributor: (r.remaining_allocation_qty, r.remaining_allocation_qty_region)
           for r in ln.rebalance_quota(_split(spark), orders).collect()}
    assert got == {"A": (30.0, 45.0), "B": (15.0, 45.0), "C": (0.0, 45.0)}
    assert sum(v[0] for v in got.values()) == 45.0


def test_remaining_quota(spark):
    po = spark.createDataFrame([("R", d, "S", q) for d, q in (("A", 10.0), ("B", 10.0), ("C", 35.0))],
                               "region string, distributor_name string, sku string, order_qty double")
    got = {r.distributor: (r.remaining_allocation_qty, r.remaining_allocation_qty_region)
           for r in ln.remaining_quota(_split(spark), po).collect()}
    assert got == {"A": (40.0, 45.0), "B": (20.0, 45.0), "C": (0.0, 45.0)}


def test_split_launch_quota_rounds_each_share(spark):
    quota = spark.createDataFrame([("r", "s", date(2025, 11, 1), 100.0)],
                                  "region string, sku string, calendar_date date, allocation double")
    shares = spark.createDataFrame([("R", d, 1 / 3) for d in "ABC"], "region string, distributor string, "
                                                                     "contrib_ratio double")
    got = rows(ln.split_launch_quota(quota, shares, date(2025, 11, 1)), "allocation_per_dist")
    assert got == [(33.0,)] * 3


def test_launch_override_zero_for_blocked_and_quota_for_others(spark):
    frame = spark.createDataFrame([("r", "S", "A", True, 5.0, 12.0), ("r", "S", "B", False, 5.0, 12.0),
                                   ("r", "S", "C", False, 5.0, 12.0)],
                                  "region string, _sk string, _dk string, blocked boolean, "
                                  "buffer_plan_by_am_l3m_qty_adj double, buffer_plan_by_lm_qty_adj double")
    rem = spark.createDataFrame([("R", "S", "A", 3.0, 9.0), ("R", "S", "B", 0.0, 9.0)],
                                "region string, sku string, distributor string, remaining_allocation_qty double, "
                                "remaining_allocation_qty_region double")
    got = {r._dk: (r.buffer_plan_by_lm_qty_adj, r.remaining_allocation_qty_region)
           for r in rp.apply_launch_override(frame, rem).collect()}
    assert got == {"A": (0.0, 9.0), "B": (0.0, 9.0), "C": (12.0, None)}


def test_month_end_covers_and_potential(spark):
    w = 14.0
    f = spark.createDataFrame([(0.0, 7.0, 7.0, 21.0, 21.0, w, w, 4.0, 1.0)],
                              "total_stock double, buffer_plan_by_lm_qty_adj double, buffer_plan_by_am_l3m_qty_adj double, "
                              "expected_consumption_to_month_end_lm double, expected_consumption_to_month_end_am_l3m double, "
                              "avg_weekly_st_lm_qty double, avg_weekly_st_am_l3m_qty double, woi_standard double, "
                              "price_for_store double")
    assert rows(rp.month_end_cover_floored(f), "woi_end_of_month_by_lm") == [(0.0,)]
    assert rows(rp.month_end_cover_gated(f), "woi_end_of_month_by_l3m") == [(-1.0,)]
    g = f.withColumns({"total_stock": F.lit(50.0), "buffer_plan_by_am_l3m_qty_adj": F.lit(20.0)})
    assert rows(rp.sell_through_potential(g), "st_potential_by_am_l3m_qty") == [(14.0,)]


def test_assortment_tiers(spark):
    f = spark.createDataFrame([("D", f"S{i:03d}", float(200 - i), 1.0) for i in range(1, 121)],
                              "distributor string, sku string, avg_am_l3m_st_qty double, lead_time_week double")
    t = {r.assortment_rank: (r.assortment, r.woi_standard) for r in assign_tiers(f, TIERS, OTHER_TIER).collect()}
    assert [t[k][0] for k in (16, 17, 46, 47, 112, 113)] == [
        "Must Have SKU", "Best Selling SKU", "Best Selling SKU", "Popular SKU", "Popular SKU", "Others SKU"]
    assert t[1][1] == 9.0 and t[113][1] == 5.0
