"""Cleaning the label dimension.

Deduplication keeps one name per label id: the smallest by code point, a null
name ranking before any string. It is a plain grouped aggregation, so Spark
combines map-side and shuffles once on the label id; no window sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _has_null_name():
    return F.count(F.lit(1)) > F.count("label_name")


def dedupe_labels(parsed_labels: DataFrame) -> DataFrame:
    """One ``(label_id, label_name)`` per non-null id; the kept name is the smallest, null first."""
    return (
        parsed_labels.where(F.col("label_id").isNotNull())
        .groupBy("label_id")
        .agg(F.when(~_has_null_name(), F.min("label_name")).alias("label_name"))
    )


def label_name_conflicts(parsed_labels: DataFrame) -> DataFrame:
    """Label ids named in more than one way (null counting as one value), with the kept name."""
    grouped = (
        parsed_labels.where(F.col("label_id").isNotNull())
        .groupBy("label_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sort_array(F.collect_set("label_name")).alias("names"),
            _has_null_name().alias("has_null"),
            F.min("label_name").alias("_min"),
        )
    )
    distinct_values = F.size("names") + F.col("has_null").cast("int")
    return grouped.where(distinct_values >= 2).select(
        "label_id", "lines", "names", "has_null", F.when(~F.col("has_null"), F.col("_min")).alias("kept")
    )
