"""A stored rollup that new release files are merged into.

Each change is one job with one write: the merged rollup and the paths of the
release files it counts go to a new run folder together, and the run counts once
it is complete (see ``groovebase.runs``). A run that fails leaves the earlier one in
place, and files that are already counted are left out, so applying them again
adds nothing. Make one change at a time; of two at once, only the later would count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.operators.rollup import ROLLUP_COLUMNS, merge_rollups, merge_stored_rollups, rollup_artist_decades
from groovebase.runs import complete_runs, new_run
from groovebase.sources.releases import accepted_releases
from groovebase.sources.rollups import parse_rollup_lines

ROLLUP_SCHEMA = "label_id int, artist_id int, decade int, artist_name string, albums_count bigint, genres array<string>"


def _part(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    runs = complete_runs(spark, store)
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, part string").parquet(runs[-1]).where(F.col("part") == part).drop("part")


def read_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The store's current rollup; empty before the first change."""
    return _part(spark, store, "rollup", ROLLUP_SCHEMA).select(*ROLLUP_COLUMNS)


def _replace(rollup: DataFrame, counted: DataFrame, store: str) -> None:
    both = rollup.withColumn("part", F.lit("rollup")).unionByName(counted.withColumn("part", F.lit("counted")), allowMissingColumns=True)
    both.write.partitionBy("part").parquet(new_run(store))


def add_rollup_text(stored_rollup_lines: DataFrame, store: str) -> None:
    """Merge rollup text of earlier runs into the store. It names no release files, so give it once."""
    spark = stored_rollup_lines.sparkSession
    merged = merge_rollups(read_rollup(spark, store), merge_stored_rollups(parse_rollup_lines(stored_rollup_lines)))
    _replace(merged, _part(spark, store, "counted", "path string"), store)


def add_release_files(release_lines: DataFrame, store: str) -> None:
    """Merge release lines into the store: counts added, genres united, new keys inserted, other keys kept."""
    spark = release_lines.sparkSession
    counted = _part(spark, store, "counted", "path string")
    # Lines are rolled up per file first, so that only combined rows meet the list of counted files.
    per_file = rollup_artist_decades(accepted_releases(release_lines), within=("path",))
    merged = merge_rollups(read_rollup(spark, store), per_file.join(counted, "path", "left_anti"))
    _replace(merged, counted.unionByName(release_lines.select("path")).distinct(), store)
