"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from groovebase.session import work_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the session's checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no more than the tasks since.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
