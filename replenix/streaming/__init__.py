"""Structured Streaming jobs.

Each stream reads its source with a declared schema and keeps its progress in
a checkpoint folder, so a restart resumes without losing or double-counting
rows. The sums that the streams maintain are additive, so they need no
aggregation state: each micro-batch is summed on its own and merged into a
month- or date-partitioned table by `replenix.plans.monthly_table`, under the
micro-batch id, so a replayed batch adds nothing. The final answer is a small
aggregate of that table. Late rows need no watermark: they are added to the
months they belong to, however old.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replenix.functions import month_start, norm_key, parse_ymd
from replenix.sources import SCHEMAS, table_path


def read_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream a table's files. A table stored as a folder streams that folder
    (new files arriving there are new data); a table stored as one file
    streams the file from its folder."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(base, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent()))
    return reader.parquet(path)


def land_stream(spark: SparkSession, base: str, name: str, landing: str, checkpoint: str) -> None:
    """Copy a source table, read as a stream, into a landing table: each
    micro-batch is written to its own folder (overwritten on replay)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(landing, f"{name}.parquet", f"batch={batch_id}"))

    q = (read_stream(spark, base, name).writeStream.foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
