"""Jobs for very large catalogues: sketch-based distinct counts and heavy-hitter labels.

Distinct counts use the DataSketches HyperLogLog sketch (``hll_sketch_agg``).
Sketches merge across partitions, so a distinct count per label or decade is
one combined aggregation with no shuffle of distinct values, and a sketch
never grows past ``2^lg_k`` four-bit registers however many rows or distinct
values its group holds. Small groups stay in the sketch's exact list mode, so
their counts are exact; large groups have a relative standard error of about
``1.04 / sqrt(2^lg_k)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.plans.sql_common import RELEASES_CTE, with_ctes
from groovebase.sources.lines import CatalogueTables
from groovebase.sources.releases import accepted_releases

# Sketch size: 2^14 registers, about 0.8% relative standard error, so that
# estimates stay well inside a 5% error bound on every group.
SKETCH_LG_K = 14

# Share of all accepted lines from which a label counts as a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_releases(CatalogueTables(spark, data_dir).release_lines, positions=False)


def approx_label_decade_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (label, decade): a sketch estimate of distinct artists, and the exact line count."""
    return _accepted(spark, data_dir).groupBy("label_id", "decade").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("artist_id", SKETCH_LG_K)), F.lit(1)).alias("artists_estimate"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_label_distinct_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: a sketch estimate of distinct release ids."""
    return _accepted(spark, data_dir).groupBy("label_id").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("id", SKETCH_LG_K)), F.lit(1)).alias("releases_estimate")
    )


def heavy_hitter_labels(spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Labels holding at least ``share`` of all accepted lines, with their line counts.

    One pass over the lines: a combined count per label, then a filter against
    the total, which is a scalar subquery over those per-label counts (the
    shuffle is reused, the lines are not scanned again). Counts are exact,
    so they sit within any error bound an approximate count would promise.
    """
    counts = _accepted(spark, data_dir).groupBy("label_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = counts.select(F.sum("lines_estimate")).scalar()
    return counts.where(F.col("lines_estimate") >= F.lit(share) * total)


HEAVY_HITTER_LABELS_SQL = with_ctes(
    RELEASES_CTE,
    "c AS (SELECT label_id, count(*) AS lines_estimate FROM accepted GROUP BY label_id)",
    body="SELECT * FROM c WHERE lines_estimate >= 0.01 * (SELECT sum(lines_estimate) FROM c)",
)
