"""Sending this package to the executors."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_sent: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python tasks import the package, wherever it lies on the driver. Only the first call of an application acts."""
    context = spark.sparkContext
    if context.applicationId not in _sent:
        package = Path(__file__).resolve().parent.parent
        archive = Path(tempfile.mkdtemp(prefix="package-")) / package.name
        context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
        _sent.add(context.applicationId)
