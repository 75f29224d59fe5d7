"""Output folders that keep every run.

A run writes to a new folder below the output folder, and readers take the
newest complete one. A rerun thus takes the place of earlier results, also those
of a failed run, but removes nothing.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

PREFIX = "written="


def new_run(folder: str) -> str:
    """A new folder below ``folder`` for one run's files; names sort by time."""
    return f"{folder.rstrip('/')}/{PREFIX}{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def complete_runs(spark: SparkSession, pattern: str) -> list[str]:
    """Folders of all complete runs below the folders that match ``pattern``, by name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/{PREFIX}*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(status.getPath().getParent().toString() for status in found)


def latest_run(spark: SparkSession, folder: str) -> str:
    """The newest complete run below ``folder``, or ``folder`` itself when it isn't divided into runs."""
    return max(complete_runs(spark, folder), default=folder)
