"""Which labels draw the artists of other labels, where a move from an influential label weighs more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovebase.session import stored
from groovebase.sources.lines import CatalogueTables
from groovebase.sources.releases import accepted_releases

PASSED_ON = 0.85
"""Share of a label's influence that its leaving artists pass on; the rest is spread over all labels."""

_STEPS = 4


def label_moves(accepted: DataFrame) -> DataFrame:
    """``source, target, moves``: artists that went from one label to the next.

    An artist's labels are ordered by the year of the first release on them, equal years by label id.
    """
    joined = accepted.groupBy("artist_id", "label_id").agg(F.min("release_date").alias("year"))
    before = F.lag("label_id").over(Window.partitionBy("artist_id").orderBy("year", "label_id"))
    steps = joined.select(before.alias("source"), F.col("label_id").alias("target")).where("source IS NOT NULL")
    return steps.groupBy("source", "target").agg(F.count(F.lit(1)).alias("moves"))


def spread_influence(labels: DataFrame, moves: DataFrame, most_off: float = 0.0004) -> DataFrame:
    """``label_id, influence`` for all ``labels``; influences sum to 1 and are off by less than ``2 * most_off`` of their value.

    Labels without leaving artists spread their influence over all labels. That
    adds the same amount to every label, so it is left out while solving: each
    label then has 1 plus what is passed on to it, and the sum is scaled to 1 at
    the end. Some steps run at a time; in between, the values are scaled so that
    their total is in balance, without which the total would be the last to settle.
    """
    leaving = moves.groupBy("source").agg(F.sum("moves").alias("leaving"))
    shares = stored(
        moves.join(leaving, "source").select("source", "target", (PASSED_ON * F.col("moves") / F.col("leaving")).alias("share")), "label-shares"
    )
    base = stored(labels.join(leaving, labels.label_id == leaving.source, "left").select("label_id", F.col("source").isNotNull().alias("passes")), "labels")
    value = base.select("label_id", "passes", F.lit(1.0).alias("value"))
    while True:
        for _ in range(_STEPS):
            passed = shares.join(value, F.col("source") == F.col("label_id")).groupBy("target").agg(F.sum(F.col("share") * F.col("value")).alias("passed"))
            value = value.withColumnRenamed("value", "old").join(passed, F.col("label_id") == F.col("target"), "left").select(
                "label_id", "passes", (1 + F.coalesce("passed", F.lit(0.0))).alias("value"), "old"
            )
            last, value = value, value.drop("old")
        last = stored(last, "label-values")
        about = last.agg(
            F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.sum(F.when(F.col("passes"), F.col("value"))).alias("passing"),
            F.sum(F.abs(F.col("value") - F.col("old"))).alias("change"),
        ).first()
        # No value is below 1, and all later changes together stay below this multiple of the last one.
        if not about.n or about.change * PASSED_ON / (1 - PASSED_ON) <= most_off:
            return last.select("label_id", (F.col("value") / (about.total or 1)).alias("influence"))
        balance = about.n / (about.total - PASSED_ON * (about.passing or 0))
        value = last.select("label_id", "passes", (F.col("value") * balance).alias("value"))


def label_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label the artists that came and went, and its share of all influence."""
    accepted = accepted_releases(CatalogueTables(spark, data_dir).release_lines, positions=False).select("artist_id", "label_id", "release_date")
    moves = stored(label_moves(accepted), "label-moves")
    labels = accepted.select("label_id").distinct()
    arrived = moves.groupBy(F.col("target").alias("label_id")).agg(F.sum("moves").alias("moves_in"))
    left = moves.groupBy(F.col("source").alias("label_id")).agg(F.sum("moves").alias("moves_out"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return spread_influence(labels, moves).join(arrived, "label_id", "left").join(left, "label_id", "left").select(
        "label_id", count("moves_in"), count("moves_out"), "influence"
    )
