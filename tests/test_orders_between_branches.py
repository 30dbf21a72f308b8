"""Keying errors, backtest, reorder points, transfers and the plan for a later
date: worked cases on made-up rows and comparison with plain versions."""

import random
import statistics
import tempfile
from datetime import date

import pytest

from replenix import jobs
from replenix.operators import backtest as bt
from replenix.operators import keying_errors as ke
from replenix.operators import reorder as ro
from replenix.operators import transfers as tf

from .compare import assert_same_rows
from .conftest import data_dir

SALES = "distributor_name string, product_id string, brand string, calendar_date date, quantity double"


def _sales(spark, rows):
    return spark.createDataFrame([(d, s, "KAVEX", day, q) for d, s, day, q in rows], SALES)


def test_median_is_exact_for_odd_even_and_repeated_values(spark):
    rng = random.Random(5)
    rows, want = [], {}
    for sku, n in [("A", 1), ("B", 2), ("C", 7), ("D", 8), ("E", 3000)]:
        sizes = [rng.choice([0.5, 1.0, 2.0, 3.0, 12.0, 1000.0]) for _ in range(n)]
        rows += [("X", f" {sku.lower()}\t", None, s * rng.choice([1, -1])) for s in sizes]
        want[sku] = statistics.median(sizes)
    rows += [("X", "A", None, 0.0), ("X", "A", None, None), ("X", "ZERO", None, 0.0)]
    got = ke.typical_quantities(ke.quantity_counts(_sales(spark, rows))).collect()
    assert {r.sku: r.typical_qty for r in got} == want


def test_clean_and_suspect_rows_are_the_whole_table(spark):
    """Repeated rows stay repeated, a hundredfold return is suspect, and rows without a quantity are clean."""
    day = date(2025, 8, 4)
    rows = [("X", "A", day, 2.0)] * 5 + [("X", "a ", day, 200.0)] * 2 + [("Y", "A", None, -200.0),
                                                                      ("Y", "A", day, 199.5), ("Y", "A", day, None)]
    sales = _sales(spark, rows)
    clean, suspect = ke.write_by_quality(sales, tempfile.mkdtemp(prefix="quality-") + "/run")
    assert sorted(r.quantity for r in suspect.collect()) == [-200.0, 200.0, 200.0]
    assert {r.typical_qty for r in suspect.collect()} == {2.0}
    assert_same_rows(clean.unionByName(suspect.drop("typical_qty")).toPandas(), sales.toPandas())


def test_no_suspect_rows_and_no_rows_at_all(spark):
    for rows in ([("X", "A", None, 2.0)], []):
        clean, suspect = ke.write_by_quality(_sales(spark, rows), tempfile.mkdtemp(prefix="quality-") + "/run")
        assert (clean.count(), suspect.count()) == (len(rows), 0)


def test_backtest_with_a_missing_month(spark):
    """July is forecast from April to June, without rows in May; the peak falls back to January to March where the
    recent months have nothing."""
    rows = [("X", "A", date(2025, 4, 3), 6.0), ("X", "A", date(2025, 6, 9), 3.0), ("X", "A", date(2025, 7, 1), 4.0),
            ("X", "B", date(2025, 2, 1), 5.0), ("X", "C", date(2024, 12, 31), 9.0)]
    months = bt.months_for(date(2025, 7, 1), date(2025, 7, 1))
    counts = ke.clean_period_counts(_sales(spark, rows), (), bt.month_in(months))
    products = spark.createDataFrame([("a", "Kavex "), ("b", "kavex")], "sku string, brand string")
    [r] = bt.demand_basis_errors(counts, products, months).collect()
    # A: forecasts 4.5, 3 and 6 against 4. B: 0, 0 and 5 against nothing. C was last sold too long ago.
    assert (r.month, r.brand, r.pairs, r.actual_qty) == (date(2025, 7, 1), "KAVEX", 2, 4.0)
    assert (r.am_error, r.lm_error, r.peak_error) == pytest.approx((0.5 / 4, 1 / 4, 7 / 4))


def test_reorder_point_counts_weeks_without_sales(spark):
    window = ro.full_weeks_before(date(2025, 11, 20), 13)
    assert window == (date(2025, 8, 18), date(2025, 11, 16))
    rows = [("X", "A", date(2025, 8, 18), 10.0), ("X", "A", date(2025, 11, 16), 20.0),
            ("X", "A", date(2025, 11, 17), 99.0), ("X", "EVEN", None, 1.0)]
    rows += [("X", "EVEN", date.fromordinal(window[0].toordinal() + 7 * i), 0.5) for i in range(13)]
    counts = ke.clean_period_counts(_sales(spark, rows), (), ro.week_in(window))
    frame = spark.createDataFrame([("X", "A", 3.0, 50.0), ("X", "EVEN", 0.0, 1.0), ("X", "NONE", 1.0, 0.0)],
                                  "_dk string, _sk string, lead_time_week double, total_stock double")
    got = {r._sk: r for r in ro.reorder_points(frame, ro.weekly_variation(counts, 13)).collect()}
    weeks = [10.0, 20.0] + [0.0] * 11
    assert got["A"].sd_weekly_qty == pytest.approx(statistics.stdev(weeks))
    assert got["A"].reorder_point == pytest.approx(-(-(sum(weeks) / 13 * 4 + 1.645 * statistics.stdev(weeks) * 2) // 1))
    assert (got["EVEN"].sd_weekly_qty, got["EVEN"].reorder_point, got["EVEN"].order_now) == (0.0, 1.0, False)
    assert (got["NONE"].reorder_point, got["NONE"].order_now) == (0.0, False)


def _one_by_one(branches):
    """Transfers of one company's SKU with every unit written out."""
    line = {}
    for spare in (True, False):
        side = sorted((b for b in branches if b[1] == spare), key=lambda b: (-b[2], b[0]))
        line[spare] = [code for code, _, units in side for _ in range(units)]
    found = {}
    for pair in zip(line[True], line[False]):
        found[pair] = found.get(pair, 0) + 1
    return found


def test_transfers_equal_unit_by_unit_matching(spark):
    rng = random.Random(11)
    rows, want = [], {}
    for i in range(40):
        sku = f"S{i}"
        branches = [(f"B{j}", rng.random() < 0.5, rng.randint(1, 6)) for j in range(rng.randint(1, 12))]
        rows += [("CO", sku, code, spare, float(units), 2.5) for code, spare, units in branches]
        want |= {(sku, *pair): n for pair, n in _one_by_one(branches).items()}
    frame = spark.createDataFrame(rows, "company string, sku string, distributor_code string, spare boolean, "
                                        "units double, price_for_distri double")
    got = tf.match_transfers(frame).collect()
    assert {(r.sku, r.from_distributor_code, r.to_distributor_code): r.transfer_qty for r in got} == want
    assert len(got) == len(want) and all(r.transfer_val == 2.5 * r.transfer_qty for r in got)


def test_branches_spare_only_what_they_have_on_hand(spark):
    """Stock above the target counts only as far as it has arrived; other companies and unknown ones don't matter."""
    rows = [("Co ", "B1", 4.0, 1.0, 9.0, 3.0), ("CO", "B2", 4.0, 1.0, 2.5, 2.5), ("CO", "B3", None, 1.0, 9.0, 9.0),
            (None, "B4", 4.0, 1.0, 9.0, 9.0), ("CO", "B5", 4.0, 1.0, 9.0, -1.0)]
    frame = spark.createDataFrame(rows, "distributor_company string, distributor_code string, woi_standard double, "
                                        "avg_weekly_st_lm_qty double, total_stock double, current_stock_qty double")
    got = tf.spare_and_needed(frame).collect()
    assert {(r.company, r.distributor_code, r.spare, r.units) for r in got} == {("CO", "B1", True, 3.0),
                                                                             ("CO", "B2", False, 2.0)}


def test_rolling_over_to_the_same_day_changes_nothing(spark):
    got = jobs.plan_rollover(spark, data_dir("sf0.001"), next_as_of=date(2025, 11, 20))
    assert got.count() > 0
    assert got.where("qty_change <> 0 OR val_change <> 0").count() == 0
