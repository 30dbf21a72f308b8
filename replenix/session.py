"""Where jobs write their tables.

Jobs that persist results (snapshots, upserted tables, stream state) write
under the shared folder the cluster names in `spark.checkpoint.dir`, read from
the session. Only a local-mode session without that setting (a test or a
laptop) gets a fresh folder of its own; a cluster session without it fails
rather than writing to a machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Folders made for local sessions started without spark.checkpoint.dir.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (the folder itself,
    not the per-application subfolder Spark adds, so reruns find earlier
    output)."""
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) \
        or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write their tables there")
    if sc.applicationId not in _LOCAL_ROOTS:
        path = tempfile.mkdtemp(prefix="replenix-")
        sc.setCheckpointDir(path)
        _LOCAL_ROOTS[sc.applicationId] = path
    return _LOCAL_ROOTS[sc.applicationId]


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared output folder (`<checkpoint dir>/replenix/...`)."""
    root = spark.conf.get("replenix.output.dir", None) or os.path.join(checkpoint_root(spark), "replenix")
    return os.path.join(root, *parts)


def location_key(spark: SparkSession, path: str) -> str:
    """Short stable name for an input location, so outputs of different
    inputs never mix. The location is qualified by its file system, so it has
    the same name from any working directory and with or without a scheme."""
    import hashlib
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{p.getName() or 'root'}-{hashlib.sha1(fs.makeQualified(p).toString().encode()).hexdigest()[:10]}"


def content_key(spark: SparkSession, path: str) -> str:
    """location_key() of a file or folder with the length and time of change
    of what it holds, so that a replaced input counts as new."""
    import hashlib
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in fs.listStatus(p))
    return f"{location_key(spark, path)}-{hashlib.sha1('|'.join(found).encode()).hexdigest()[:10]}"


def materialize(df, name: str = "frame"):
    """Write `df` as parquet under the shared folder and continue from the
    written copy: later branches read it instead of recomputing its lineage,
    a lost executor does not send the work back to the raw inputs, and the
    optimizer sees the copy's real size (so small copies are broadcast). The
    copy is removed when the application ends."""
    spark = df.sparkSession
    path = output_path(spark, "frames", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(p)
    return spark.read.parquet(path)
