"""Monthly net sell-through table maintained by merging batches.

Each batch of raw sell-through rows is aggregated to (distributor, SKU,
month) and added into the month-partitioned table; late rows simply touch the
(older) months they belong to, and only those months are rewritten. Sums and
counts are additive, so the table is the same for any split of the rows into
batches and any batch order.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenix.functions import month_start, norm_key
from replenix.plans.monthly_table import add_measures, exists, merge_batch, merged_batches, read_table

KEYS = ["distributor_name", "sku"]
COLUMNS = ["distributor_name", "sku", "month", "net_qty", "row_count"]

# One row for each file and batch that took its rows in; later turns replace earlier ones.
FILES = "batch_id string, turn int, file string, version string"


def monthly_batch(rows: DataFrame, *more: str) -> DataFrame:
    """Aggregate raw rows (non-NULL date and quantity) to the table's grain,
    and by the columns `more`."""
    return (
        rows.where(F.col("calendar_date").isNotNull() & F.col("quantity").isNotNull())
        .groupBy(norm_key("distributor_name").alias("distributor_name"), norm_key("product_id").alias("sku"),
                 month_start("calendar_date").alias("month"), *more)
        .agg(F.sum("quantity").alias("net_qty"), F.count(F.lit(1)).alias("row_count"))
    )


def merge_sell_through(spark: SparkSession, table: str, rows: DataFrame, batch_id: str) -> bool:
    """Merge one batch of raw rows; False when it was merged before."""
    return merge_batch(spark, table, monthly_batch(rows), batch_id, KEYS, _combine)


def _combine(rows: DataFrame) -> DataFrame:
    """Add up a key's rows. A key that lost its last raw row leaves the table."""
    return add_measures(KEYS, "month", ["net_qty", "row_count"])(rows).where(F.col("row_count") != 0)


def merge_files(spark: SparkSession, table: str, rows: DataFrame) -> bool:
    """Merge the files behind `rows` that are new or were written again since
    the last call, all in one batch; False when there are none.

    What each file contributes is kept beside the table. A file that was
    written again counts with the difference between its new and its old
    contribution: nothing if its rows are the same, the correction if they
    changed. A file that was removed keeps what it contributed. A record of
    the files' versions is written before the merge and counts only once the
    log has its batch, so a run may stop anywhere.
    """
    own, record = os.path.join(table, "_contributions"), os.path.join(table, "_files")
    found = rows.select(F.col("_metadata.file_path").alias("file"),
                        F.concat_ws("-", "_metadata.file_size", "_metadata.file_modification_time").alias("version"))
    # A file without any rows has no metadata to read either. Spark spells local paths in two ways.
    files = [f.replace("file:///", "file:/", 1) for f in rows.inputFiles()]
    found = dict.fromkeys(files, "empty") | {r.file: r.version for r in found.distinct().collect()}
    merged = merged_batches(spark, table)
    seen = spark.read.schema(FILES).parquet(record).collect() if exists(spark, record) else []
    seen = sorted((r for r in seen if r.batch_id in merged), key=lambda r: r.turn)
    known = {r.file: r for r in seen}
    changed = [f for f, version in found.items() if f not in known or known[f].version != version]
    if not changed:
        return False
    batch_id, turn = uuid.uuid4().hex, len({r.batch_id for r in seen})

    def contributions(batch: str, files: list[str]) -> DataFrame:
        return spark.read.parquet(os.path.join(own, batch)).where(F.col("file").isin(files)).drop("file")

    dated = rows.where(F.col("_metadata.file_path").isin(changed)).withColumn("file", F.col("_metadata.file_path"))
    monthly_batch(dated, "file").write.parquet(os.path.join(own, batch_id))
    (spark.createDataFrame([(batch_id, turn, f, found[f]) for f in changed], FILES).coalesce(1)
     .write.mode("append").parquet(record))
    batch = contributions(batch_id, changed)
    for earlier in {known[f].batch_id for f in changed if f in known}:
        old = contributions(earlier, [f for f in changed if f in known and known[f].batch_id == earlier])
        batch = batch.unionByName(old.withColumns({m: -F.col(m) for m in ("net_qty", "row_count")}))
    return merge_batch(spark, table, batch, batch_id, KEYS, _combine)


def monthly_table(spark: SparkSession, table: str) -> DataFrame:
    return read_table(spark, table).select(*COLUMNS)
