"""Session settings and the shared work folder.

``build_session`` applies the settings the jobs are tuned for: adaptive query
execution with partition coalescing and skew-join splitting, UTC time, and no
web UI. On a cluster the master and resources come from ``spark-submit``.

Jobs that cut lineage or keep intermediate tables use the folder named by
``spark.checkpoint.dir`` (a shared file system on a cluster). Only a local
session without one gets a fresh local folder; a cluster session without one
is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "groovebase", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only when none is configured."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    current = sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; executors cannot share a local one")
        current = tempfile.mkdtemp(prefix="groovebase-checkpoint-")
    sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the checkpoint root and read back, so that later steps don't compute it again."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
