"""Typed load of the raw inputs with a quarantine of rejected rows.

Every table is read with its declared schema (a missing column or changed
type fails the load). Rows are rejected when a required text key is NULL or
blank after trimming, when a stock date is present but unreadable, or when a
master table's normalised key occurs more than once (all such rows). Accepted
rows are written with normalised key columns added (`<column>_key`) next to
the raw spellings; rejected rows go to one quarantine table with the table
name, the reason and the row as JSON. A rerun replaces the previous output.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from replenix.functions import norm_key, trim_blanks, unreadable_date
from replenix.sources import SCHEMAS, read_table

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

FEED_KEYS = ["order_no", "sku", "distributor_name"]

REQUIRED_KEYS = {
    "distributors": ["distributor"],
    "products": ["sku"],
    "sku_policy": ["sku"],
    "sell_through": ["distributor_name", "product_id"],
    "stock": ["distributor", "prod_id", "tagging"],
    "targets": ["distributor", "type_subject"],
    "launch_quota": ["region", "sku"],
    "po_in_transit": FEED_KEYS,
    "po_tracking_mtd": FEED_KEYS,
    "po_shipment_mtd": FEED_KEYS,
    "po_shipment_all": FEED_KEYS,
    "po_tracking_all": FEED_KEYS,
}

# Master tables whose normalised key must be unique.
UNIQUE_KEYS = {"distributors": "distributor", "products": "sku", "sku_policy": "sku"}

# Text columns that get a normalised `<column>_key` companion.
KEY_COLUMNS = {
    "distributors": ["distributor", "region"],
    "products": ["sku", "brand"],
    "sku_policy": ["sku"],
    "sell_through": ["distributor_name", "product_id", "brand"],
    "stock": ["distributor", "prod_id", "tagging"],
    "targets": ["distributor", "type_subject"],
    "launch_quota": ["region", "sku"],
    **{f: ["distributor_name", "sku", "region", "brand", "sales_order_type"] for f in
       ("po_in_transit", "po_tracking_mtd", "po_shipment_mtd", "po_shipment_all", "po_tracking_all")},
}


def with_reject_reason(name: str, df: DataFrame) -> DataFrame:
    """Add `_reason`: NULL for accepted rows, else why the row is rejected."""
    reason = None
    for c in REQUIRED_KEYS[name]:
        blank = F.col(c).isNull() | (trim_blanks(c) == "")
        cond_reason = F.lit(f"missing {c}")
        reason = F.when(blank, cond_reason) if reason is None else reason.when(blank, cond_reason)
    if name == "stock":
        reason = reason.when(unreadable_date("date"), F.lit("unreadable date"))
    if name in UNIQUE_KEYS:
        k = UNIQUE_KEYS[name]
        # Master tables are small (hundreds to thousands of rows per unit of
        # scale); a window per normalised key counts its rows.
        n = F.count(F.lit(1)).over(Window.partitionBy(norm_key(k)))
        reason = reason.when(n > 1, F.lit(f"duplicate {k}"))
    return df.withColumn("_reason", reason)


@contextmanager
def both_files_open(spark: SparkSession) -> Iterator[None]:
    """Let a task write accepted and rejected rows side by side.

    Otherwise it sorts all its rows by status first, which takes memory for a
    whole part of the source.
    """
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "2")
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def load_planning_inputs(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write every table typed, with normalised keys, and return its counts.

    Accepted rows are in `out/<table>/status=accepted`, rejected ones with their
    `reason` in `out/<table>/status=rejected`. Both are written in one pass over
    the source, which counts the rows on the way.
    """
    rows = []
    for name in SCHEMAS:
        counts = Observation(name)
        df = with_reject_reason(name, read_table(spark, base, name)).withColumnRenamed("_reason", "reason")
        df = df.withColumns({f"{c}_key": norm_key(c) for c in KEY_COLUMNS[name]})
        accepted = F.col("reason").isNull()
        df = df.withColumn("status", F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")))
        df = df.observe(counts, F.count(F.lit(1)).alias("read"), F.count_if(accepted).alias("written"))
        with both_files_open(spark):
            df.write.mode("overwrite").partitionBy("status").parquet(os.path.join(out, name))
        rows.append((name, counts.get["read"], counts.get["written"], counts.get["read"] - counts.get["written"]))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint, "
                                       "rows_quarantined bigint")
