"""The top-labels report: per decade, the labels with most releases.

The report is built from the artist-decade rollup, not from raw lines: one row
per (label, artist, decade) is already combined, so the per-(label, decade)
totals, artist counts and genre tokens come from one more grouped aggregation
over that small table. The label dimension is joined to the aggregated totals
(few rows per label), ranking happens after the join, so a label missing from
the dimension takes no place, and only the kept rows are ever ordered on one
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groovebase.functions.text import genre_tokens
from groovebase.operators.ranking import top_k_per_group
from groovebase.operators.rollup import explode_tokens, merge_rollups

REPORT_COLUMNS = ["label_name", "decade", "artists_count", "releases_count", "genres"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("label_name", T.StringType()),
        T.StructField("decade", T.IntegerType()),
        T.StructField("artists_count", T.LongType()),
        T.StructField("releases_count", T.LongType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)

TOP_LABELS = 3


def label_decade_stats(rollup: DataFrame) -> DataFrame:
    """Per (label_id, decade) of a key-unique rollup: releases, distinct artists, genre tokens.

    Genres are split on ';' here (the report's reading of a packed genre list),
    so ``Jazz;Funk`` counts as two genres.
    """
    tokens = F.flatten(F.transform("genres", lambda g: genre_tokens(g)))
    exploded = explode_tokens(rollup.select("label_id", "decade", "albums_count", tokens.alias("_t")), F.col("_t"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return exploded.groupBy("label_id", "decade").agg(
        F.sum(F.when(first, F.col("albums_count"))).cast("long").alias("releases_count"),
        F.count(F.when(first, F.lit(1))).alias("artists_count"),
        F.sort_array(F.collect_set("_token")).alias("genres"),
    )


def rank_known_labels(stats: DataFrame, labels: DataFrame, k: int = TOP_LABELS) -> DataFrame:
    """Join totals to the cleaned labels (inner) and keep the top ``k`` per decade.

    Ties at the cut go to labels with genres, where ``stats`` tells them, then
    to the smaller label id, so reruns agree.
    """
    joined = stats.join(labels, "label_id", "inner")
    ties = [F.col("has_genres").desc()] if "has_genres" in stats.columns else []
    return top_k_per_group(joined, ["decade"], [F.col("releases_count").desc_nulls_last(), *ties, F.col("label_id")], k)


def top_labels(rollup: DataFrame, labels: DataFrame, k: int = TOP_LABELS) -> DataFrame:
    """The report rows: label_name, decade, artists_count, releases_count, genres."""
    return rank_known_labels(label_decade_stats(rollup), labels, k).select(*REPORT_COLUMNS)


def top_labels_of_parts(parts: DataFrame, labels: DataFrame, k: int = TOP_LABELS) -> DataFrame:
    """The same report over rollup rows whose keys may repeat, such as those of several runs.

    Release counts alone decide the ranking, so they are summed first. Only the
    rows of the labels that lead a decade are then merged for artists and genres.
    """
    totals = parts.groupBy("label_id", "decade").agg(F.sum("albums_count").alias("releases_count"))
    leading = rank_known_labels(totals, labels, k).select("label_id", "decade")
    # At most k rows a decade, so small enough to broadcast.
    return top_labels(merge_rollups(parts.join(F.broadcast(leading), ["label_id", "decade"], "left_semi")), labels, k)


def stored_label_decade_stats(rows: DataFrame) -> DataFrame:
    """Totals per (label_id, decade) over rollup-like rows whose keys may repeat.

    ``rows`` has ``label_id, artist_id, decade, albums_count`` and ``_tokens``
    (an array, null when the row has no genre list). A null decade is a group
    of its own; counts sum with nulls ignored; artists are distinct non-null
    ids; ``has_genres`` tells whether any row had a genre list.
    """
    exploded = explode_tokens(rows, F.col("_tokens")).drop("_tokens")
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return exploded.groupBy("label_id", "decade").agg(
        F.sum(F.when(first, F.col("albums_count"))).cast("long").alias("releases_count"),
        F.count_distinct("artist_id").alias("artists_count"),
        F.sort_array(F.collect_set("_token")).alias("genres"),
        F.max(F.col("_pos").isNotNull()).alias("has_genres"),
    )


def top_labels_from_rows(rows: DataFrame, labels: DataFrame, k: int = TOP_LABELS) -> DataFrame:
    """Report over stored (and optionally new) rollup rows.

    Labels are ranked first; a kept label whose rows had no genre list at all
    is then dropped and not replaced, as a genre join after the ranking does.
    """
    ranked = rank_known_labels(stored_label_decade_stats(rows), labels, k)
    return ranked.where(F.col("has_genres")).select(*REPORT_COLUMNS)
