"""Rollup jobs: the catalogue's main batch job and the ways stored rollups are read and merged.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw line
tables, and returns a DataFrame; nothing is collected. The ``*_SQL`` constants
state the same results in DuckDB SQL over the raw tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.operators import rollup as rollup_ops
from groovebase.operators.ranking import rows_at_max
from groovebase.plans.sql_common import RELEASES_CTE, ROLLUPS_CTE, with_ctes
from groovebase.runs import new_run
from groovebase.session import stored, work_folder
from groovebase.sinks.rollup_store import add_release_files, add_rollup_text, read_rollup
from groovebase.sinks.text import rollup_text_lines, write_rollup_text
from groovebase.sources.lines import CatalogueTables
from groovebase.sources.releases import GROUP_KEY, accepted_releases
from groovebase.sources.rollups import parse_rollup_lines


def artist_decade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, artist and decade of accepted release lines: line count, distinct trimmed genres, one name."""
    accepted = accepted_releases(CatalogueTables(spark, data_dir).release_lines, positions=False)
    return rollup_ops.rollup_artist_decades(accepted).select(*rollup_ops.ROLLUP_COLUMNS)


ARTIST_DECADE_ROLLUP_SQL = with_ctes(
    RELEASES_CTE,
    body="""
SELECT label_id, artist_id, decade, min(artist_name) AS artist_name, count(*) AS albums_count,
       list_sort(list_distinct(list(genre))) AS genres
FROM accepted GROUP BY label_id, artist_id, decade""",
)


def deduplicated_artist_decade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup with re-delivered identical lines counted once per group."""
    accepted = accepted_releases(CatalogueTables(spark, data_dir).release_lines, keep=("core",), positions=False)
    # Digests of the lines are counted, so that their text stays out of the shuffle. Half of SHA-256, 16 bytes, tells them apart.
    accepted = accepted.withColumn("core", F.unhex(F.left(F.sha2("core", 256), F.lit(32))))
    return rollup_ops.rollup_artist_decades(accepted, count_col="core").select(*rollup_ops.ROLLUP_COLUMNS)


DEDUPLICATED_ARTIST_DECADE_ROLLUP_SQL = with_ctes(
    RELEASES_CTE,
    body="""
SELECT label_id, artist_id, decade, min(artist_name) AS artist_name, count(DISTINCT core) AS albums_count,
       list_sort(list_distinct(list(genre))) AS genres
FROM accepted GROUP BY label_id, artist_id, decade""",
)


def format_rollup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup rendered as the tab-separated lines the report step reads back."""
    return rollup_text_lines(artist_decade_rollup(spark, data_dir))


def rollup_busiest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rollup groups tied for the largest release line count."""
    accepted = accepted_releases(CatalogueTables(spark, data_dir).release_lines, positions=False)
    counts = accepted.groupBy(*GROUP_KEY).agg(F.count(F.lit(1)).alias("albums_count"))
    return rows_at_max(counts, "albums_count")


ROLLUP_BUSIEST_GROUPS_SQL = with_ctes(
    RELEASES_CTE,
    "counts AS (SELECT label_id, artist_id, decade, count(*) AS albums_count FROM accepted GROUP BY ALL)",
    body="SELECT * FROM counts WHERE albums_count = (SELECT max(albums_count) FROM counts)",
)


def parse_stored_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rollup text read as typed rows, the way a declared text table reads it."""
    return parse_rollup_lines(CatalogueTables(spark, data_dir).rollup_lines)


def merge_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored partial rollups from many runs merged into one row per key."""
    return rollup_ops.merge_stored_rollups(parse_stored_rollups(spark, data_dir))


MERGE_ROLLUPS_SQL = with_ctes(
    ROLLUPS_CTE,
    "kept AS (SELECT * FROM rollup_parsed WHERE label_id IS NOT NULL AND artist_id IS NOT NULL AND decade IS NOT NULL)",
    "toks AS (SELECT label_id, artist_id, decade, unnest(string_split(genres_list, ';')) AS tok FROM kept"
    " WHERE genres_list IS NOT NULL)",
    "sums AS (SELECT label_id, artist_id, decade, min(artist_name) AS artist_name,"
    " CAST(sum(albums_count) AS BIGINT) AS albums_count FROM kept GROUP BY ALL)",
    "sets AS (SELECT label_id, artist_id, decade, list_sort(list_distinct(list(tok))) AS genres FROM toks GROUP BY ALL)",
    body="""
SELECT s.label_id, s.artist_id, s.decade, s.artist_name, s.albums_count, coalesce(t.genres, []) AS genres
FROM sums s LEFT JOIN sets t USING (label_id, artist_id, decade)""",
)


def write_merged_rollup(spark: SparkSession, data_dir: str, text_dir: str | None = None) -> DataFrame:
    """Merge the stored rollups and write the result as rollup text, which later runs read like the parts it came from.

    The text goes to a new run below ``text_dir``, by default a new folder under the session's checkpoint folder.
    """
    merged = stored(merge_rollups(spark, data_dir), "merged-rollup")
    write_rollup_text(merged, new_run(text_dir or work_folder(spark, "merged-rollup-text")))
    return merged


def stored_rollup_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys found on two or more stored rollup lines, which readers must merge."""
    parsed = parse_stored_rollups(spark, data_dir).where(
        F.col("label_id").isNotNull() & F.col("artist_id").isNotNull() & F.col("decade").isNotNull()
    )
    grouped = parsed.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("path").alias("files")
    )
    return grouped.where(F.col("lines") >= 2)


STORED_ROLLUP_REPEATED_KEYS_SQL = with_ctes(
    ROLLUPS_CTE,
    body="""
SELECT label_id, artist_id, decade, count(*) AS lines, count(DISTINCT path) AS files
FROM rollup_parsed WHERE label_id IS NOT NULL AND artist_id IS NOT NULL AND decade IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2""",
)


def incremental_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rollup with the release files added: counts raised, genres united, new keys inserted.

    Runs through a rollup store in a new folder under the session's checkpoint
    folder: first the stored rollup text, then the release files, each in one write.
    """
    tables = CatalogueTables(spark, data_dir)
    store = work_folder(spark, "rollup-store")
    add_rollup_text(tables.rollup_lines, store)
    add_release_files(tables.release_lines, store)
    return read_rollup(spark, store)


def upsert_in_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same upsert as one plan, without a store (for pipelines that write elsewhere)."""
    tables = CatalogueTables(spark, data_dir)
    before = parse_rollup_lines(tables.rollup_lines)
    return rollup_ops.upsert_rollup(before, accepted_releases(tables.release_lines, positions=False))


INCREMENTAL_ROLLUP_UPSERT_SQL = with_ctes(
    ROLLUPS_CTE,
    RELEASES_CTE,
    """rows AS (
  SELECT label_id, artist_id, decade, artist_name, CAST(albums_count AS BIGINT) AS albums_count,
         string_split(genres_list, ';') AS toks
  FROM rollup_parsed WHERE label_id IS NOT NULL AND artist_id IS NOT NULL AND decade IS NOT NULL
  UNION ALL
  SELECT label_id, artist_id, decade, artist_name, 1, [genre] FROM accepted)""",
    "sums AS (SELECT label_id, artist_id, decade, min(artist_name) AS artist_name,"
    " CAST(sum(albums_count) AS BIGINT) AS albums_count FROM rows GROUP BY ALL)",
    "toks AS (SELECT label_id, artist_id, decade, unnest(toks) AS tok FROM rows WHERE toks IS NOT NULL)",
    "sets AS (SELECT label_id, artist_id, decade, list_sort(list_distinct(list(tok))) AS genres FROM toks GROUP BY ALL)",
    body="""
SELECT s.label_id, s.artist_id, s.decade, s.artist_name, s.albums_count, coalesce(t.genres, []) AS genres
FROM sums s LEFT JOIN sets t USING (label_id, artist_id, decade)""",
)
