"""Laws of the persisted tables: batch split and order do not matter, a
rerun after a stop adds nothing twice, a restarted stream resumes."""

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from replenix.operators import audits
from replenix.operators.insights import stock_value_by_region
from replenix.plans import sell_through_monthly as stm
from replenix.session import location_key
from replenix.sources.load import OPEN_FILES, load_planning_inputs

from .compare import assert_same_rows
from .conftest import data_dir

SCHEMA = "distributor_name string, product_id string, brand string, calendar_date date, quantity double"

# Made-up sales rows: padded and mixed-case keys, a return, a NULL quantity,
# a NULL date, a late row for an early month and a row from another year.
ROWS = [
    (" Branch A ", "kvx-1", "KAVEX", date(2025, 8, 3), 5.0),
    ("BRANCH A", "KVX-1", "KAVEX", date(2025, 8, 20), -2.0),
    ("branch a", "KVX-1\t", "KAVEX", date(2025, 9, 1), None),
    ("BRANCH B", "LMA-2", "LUMARA", None, 4.0),
    ("BRANCH B", "LMA-2", "LUMARA", date(2025, 9, 9), 4.0),
    ("BRANCH B", "LMA-2", "LUMARA", date(2025, 9, 9), 4.0),
    ("BRANCH A", "KVX-1", "KAVEX", date(2025, 8, 31), 1.0),
    ("BRANCH B", "LMA-2", "LUMARA", date(2024, 12, 31), 2.0),
]


def _table(spark, batches):
    table = tempfile.mkdtemp(prefix="monthly-")
    for i, b in enumerate(batches):
        stm.merge_sell_through(spark, table, spark.createDataFrame(b, SCHEMA), f"b{i}")
    return stm.monthly_table(spark, table).toPandas(), table


def test_upsert_is_independent_of_batches(spark):
    whole, _ = _table(spark, [ROWS])
    split, _ = _table(spark, [ROWS[5:], ROWS[:2], ROWS[2:5]])
    assert_same_rows(split, whole)
    got = {(r.distributor_name, r.month): (r.net_qty, r.row_count) for r in whole.itertuples()}
    assert got[("BRANCH A", date(2025, 8, 1))] == (4.0, 3)
    assert got[("BRANCH B", date(2025, 9, 1))] == (8.0, 2)
    assert got[("BRANCH B", date(2024, 12, 1))] == (2.0, 1)


def test_upsert_rerun_adds_nothing(spark):
    before, table = _table(spark, [ROWS[:4], ROWS[4:]])
    merged = stm.merge_sell_through(spark, table, spark.createDataFrame(ROWS[4:], SCHEMA), "b1")
    assert merged is False
    assert_same_rows(stm.monthly_table(spark, table).toPandas(), before)


def _batch(spark, quantity):
    return spark.createDataFrame([("BRANCH A", "KVX-1", "KAVEX", date(2025, 8, 3), quantity)], SCHEMA)


def test_staged_batch_is_published_before_the_next_one(spark):
    """A run stops after staging b1; b2 comes before b1 is tried again."""
    table = tempfile.mkdtemp(prefix="monthly-")
    stm.merge_sell_through(spark, table, _batch(spark, 1.0), "b0")
    staged = stm.monthly_batch(_batch(spark, 10.0)).withColumn("net_qty", F.lit(11.0)) \
        .withColumn("row_count", F.lit(2).cast("long"))
    staged.write.parquet(os.path.join(table, "_staging", "b1"))
    stm.merge_sell_through(spark, table, _batch(spark, 100.0), "b2")
    assert not stm.merge_sell_through(spark, table, _batch(spark, 10.0), "b1")
    assert [(r.net_qty, r.row_count) for r in stm.monthly_table(spark, table).collect()] == [(111.0, 3)]


def test_empty_first_batch_does_no_harm(spark):
    table = tempfile.mkdtemp(prefix="monthly-")
    stm.merge_sell_through(spark, table, _batch(spark, None), "b0")
    assert stm.monthly_table(spark, table).count() == 0
    stm.merge_sell_through(spark, table, _batch(spark, 3.0), "b1")
    assert [r.net_qty for r in stm.monthly_table(spark, table).collect()] == [3.0]


def test_locations_do_not_depend_on_the_working_folder(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="input-")
    name = location_key(spark, f"file://{folder}")
    monkeypatch.chdir(folder)
    assert location_key(spark, folder) == location_key(spark, f"file:{folder}") == name


def _files(spark, path):
    return spark.read.schema(SCHEMA).parquet(path)


def test_stop_before_the_merge_is_made_up_for(spark, monkeypatch):
    folder, table = tempfile.mkdtemp(prefix="input-"), tempfile.mkdtemp(prefix="monthly-")
    _batch(spark, 7.0).write.mode("append").parquet(folder)
    with monkeypatch.context() as stopped:
        stopped.setattr(stm, "merge_batch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stm.merge_files(spark, table, _files(spark, folder))
    stm.merge_files(spark, table, _files(spark, folder))
    assert [(r.net_qty, r.row_count) for r in stm.monthly_table(spark, table).collect()] == [(7.0, 1)]


def test_load_keeps_rejected_rows_apart(spark):
    out = tempfile.mkdtemp(prefix="load-")
    counts = {r.table_name: r for r in load_planning_inputs(spark, data_dir("odd"), out).collect()}
    stock = spark.read.parquet(os.path.join(out, "stock"))
    assert stock.where("status = 'accepted'").count() == counts["stock"].rows_written
    assert stock.where("status = 'rejected' AND reason IS NOT NULL").count() == counts["stock"].rows_quarantined > 0
    assert counts["stock"].rows_read == stock.count()


def test_value_counts_the_latest_snapshot_even_without_quantities(spark):
    stock = spark.createDataFrame([("A", "S", "CURRENT STOCK", "2025-11-01", 5.0),
                                   ("A", "S", "CURRENT STOCK", "2025-11-09", None)],
                                  "distributor string, prod_id string, tagging string, date string, stock double")
    distributors = spark.createDataFrame([("A", "WEST", "Active")], "distributor string, region string, status string")
    products = spark.createDataFrame([("S", "KAVEX", 2.0)], "sku string, brand string, price_for_distri double")
    assert stock_value_by_region(stock, distributors, products).count() == 0


def test_load_writes_without_sorting_a_whole_part(spark, monkeypatch):
    """Both files of a task are open while it writes; afterwards the session is as it was."""
    seen, write = [], DataFrameWriter.parquet
    before = spark.conf.get(OPEN_FILES)

    def parquet(self, *args, **kwargs):
        seen.append(spark.conf.get(OPEN_FILES))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    load_planning_inputs(spark, data_dir("odd"), tempfile.mkdtemp(prefix="load-"))
    assert set(seen) == {"2"} and spark.conf.get(OPEN_FILES) == before


def test_repeated_rows_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    """More rows make more parts, and equal rows meet: NULL equals NULL, NaN equals NaN and 0.0 equals -0.0."""
    monkeypatch.setattr(audits, "PART_ROWS", 20)
    nan = float("nan")
    made_up = [("A", 0.0), ("A", -0.0), (None, nan), (None, nan), (None, None), (None, None), ("a", None), ("A ", 0.0)]
    rows = made_up + [(f"B{i}", 1.0) for i in range(192)]
    df = spark.createDataFrame(rows, "code string, quantity double").repartition(7)
    sizes = [len(part) for part in audits.dealt_by_value(df).rdd.glom().collect()]
    assert len(sizes) == 12 and max(sizes) < 50
    tables = {"sales": df, "few": df.limit(1), "none": df.limit(0)}
    found = {tuple(r) for r in audits.repeated_fact_rows(tables).collect()}
    assert found == {("sales", 200, 197, 3), ("few", 1, 1, 0), ("none", 0, 0, 0)}
