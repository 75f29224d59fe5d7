"""Ingest jobs: reading raw files into typed rows, quarantining what cannot be read,
and checking deliveries (per-file counts, late files, re-delivered lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovebase.plans.sql_common import RELEASES_CTE, ROLLUPS_CTE, with_ctes
from groovebase.sources import csv_sample
from groovebase.sources import releases as release_src
from groovebase.sources.lines import CatalogueTables
from groovebase.sources.rollups import parse_rollup_lines, stored_rollup_bad_lines


def parse_release_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted raw release lines as typed rows."""
    return release_src.parse_release_lines(CatalogueTables(spark, data_dir).release_lines)


PARSE_RELEASE_LINES_SQL = with_ctes(
    RELEASES_CTE,
    body="SELECT path, byte_pos, id, release_id, status, title, artist_id, artist_name, label_id, format,"
    " raw_genre AS genre, style, country, release_date FROM accepted",
)


def reject_release_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw release lines the rollup skips, each with the reason it failed."""
    return release_src.reject_release_lines(CatalogueTables(spark, data_dir).release_lines)


REJECT_RELEASE_LINES_SQL = with_ctes(
    RELEASES_CTE, body="SELECT path, byte_pos, line, reason FROM rl_classified WHERE reason IS NOT NULL"
)


def parse_rollup_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rollup text as typed rows; nothing dropped, repeated keys kept."""
    return parse_rollup_lines(CatalogueTables(spark, data_dir).rollup_lines)


PARSE_ROLLUP_LINES_SQL = with_ctes(ROLLUPS_CTE, body="SELECT * FROM rollup_parsed")


def stored_rollup_bad_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rollup lines that are not one complete typed row, with the first reason."""
    return stored_rollup_bad_lines(CatalogueTables(spark, data_dir).rollup_lines)


_RU_INT = "regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL"
STORED_ROLLUP_BAD_LINES_SQL = with_ctes(
    ROLLUPS_CTE,
    f"""r AS (SELECT path, byte_pos, line,
              CASE WHEN len(f) <> 6 THEN 'field_count'
                   WHEN NOT ({_RU_INT.format(x='f[1]')} AND {_RU_INT.format(x='f[2]')}
                             AND {_RU_INT.format(x='f[4]')} AND {_RU_INT.format(x='f[5]')}) THEN 'bad_integer'
                   WHEN f[3] = '\\N' OR f[6] = '\\N' THEN 'null_value' END AS reason
            FROM ru_split)""",
    body="SELECT * FROM r WHERE reason IS NOT NULL",
)


def parse_release_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headerless CSV sample as typed rows, missing-value markers as null."""
    return csv_sample.parse_release_csv(CatalogueTables(spark, data_dir).release_csv)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV sample lines with an unclosed quote or too many fields."""
    return csv_sample.csv_rejected_lines(CatalogueTables(spark, data_dir).release_csv)


def csv_artist_name_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV sample rows whose artist name is a missing-value marker and so reads as null."""
    return csv_sample.csv_artist_name_markers(CatalogueTables(spark, data_dir).release_csv)


def file_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed release file: lines, accepted lines and rejects by reason."""
    classified = release_src.classify_release_lines(
        CatalogueTables(spark, data_dir).release_lines, carry=("path", "arrived")
    )
    reason = F.col("reason")
    return classified.groupBy("path").agg(
        F.min("arrived").alias("arrived"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(reason.isNull(), 1)).alias("accepted"),
        F.count(F.when(reason == release_src.REASON_FIELD_COUNT, 1)).alias("field_count_rejects"),
        F.count(F.when(reason == release_src.REASON_BAD_INTEGER, 1)).alias("bad_integer_rejects"),
    )


FILE_INGEST_SUMMARY_SQL = with_ctes(
    RELEASES_CTE,
    body="SELECT path, min(arrived) AS arrived, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,"
    " count(*) FILTER (WHERE reason = 'field_count') AS field_count_rejects,"
    " count(*) FILTER (WHERE reason = 'bad_integer') AS bad_integer_rejects FROM rl_classified GROUP BY path",
)


def late_files(lines: DataFrame) -> DataFrame:
    """Files of a release line table that landed after a file of a later batch had already landed.

    Files are first reduced to one row each, then to one row per batch date;
    the earliest landing among strictly later batches is a suffix minimum over
    that per-date table (one row per calendar day), joined back to the files.
    """
    # A batch folder that is not a real date (batch=2026-13-45) counts as no batch date.
    batch = F.try_to_date(F.regexp_extract("path", r"batch=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    files = (
        lines.groupBy("path")
        .agg(F.min("arrived").alias("arrived"), F.count(F.lit(1)).alias("lines"))
        .withColumn("batch_date", batch)
        .where(F.col("batch_date").isNotNull())
    )
    per_date = files.groupBy("batch_date").agg(F.min("arrived").alias("_first"))
    later = Window.orderBy("batch_date").rowsBetween(1, Window.unboundedFollowing)
    suffix = per_date.select("batch_date", F.min("_first").over(later).alias("first_later"))
    late = files.join(suffix, "batch_date").where(F.col("first_later") < F.col("arrived"))
    return late.select("path", "batch_date", "arrived", "lines", "first_later")


def late_release_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release files that landed after a file of a later batch had already landed."""
    return late_files(CatalogueTables(spark, data_dir).release_lines)


LATE_RELEASE_FILES_SQL = """
WITH files AS (
  SELECT path, min(arrived) AS arrived, count(*) AS lines,
         TRY_CAST(nullif(regexp_extract(path, 'batch=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS batch_date
  FROM release_lines GROUP BY path),
f AS (SELECT * FROM files WHERE batch_date IS NOT NULL)
SELECT a.path, a.batch_date, a.arrived, a.lines,
       (SELECT min(b.arrived) FROM f b WHERE b.batch_date > a.batch_date) AS first_later
FROM f a
WHERE EXISTS (SELECT 1 FROM f b WHERE b.batch_date > a.batch_date AND b.arrived < a.arrived)"""


def duplicate_release_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line texts that occur on two or more rows, with copies, files and first place."""
    lines = CatalogueTables(spark, data_dir).release_lines
    # Lines are counted by digest; only the first copy of a repeated line gives its text.
    per_file = lines.groupBy(F.unhex(F.sha2("line", 256)).alias("digest"), "path").agg(
        F.count(F.lit(1)).alias("n"), F.min("byte_pos").alias("byte_pos")
    )
    repeated = (
        per_file.groupBy("digest")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"), F.min(F.struct("path", "byte_pos")).alias("_first"))
        .where(F.col("copies") >= 2)
        .select("copies", "files", F.col("_first.path").alias("path"), F.col("_first.byte_pos").alias("byte_pos"))
    )
    return lines.select("path", "byte_pos", "line").join(repeated, ["path", "byte_pos"]).select(
        "line", "copies", "files", F.col("path").alias("first_path"), F.col("byte_pos").alias("first_byte_pos")
    )


DUPLICATE_RELEASE_LINES_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT path) AS files,
       min(path) AS first_path, arg_min(byte_pos, (path, byte_pos)) AS first_byte_pos
FROM release_lines GROUP BY line HAVING count(*) >= 2"""


def duplicate_release_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release ids whose accepted lines lie in more than one file (re-delivered data)."""
    accepted = release_src.accepted_releases(CatalogueTables(spark, data_dir).release_lines, keep=("line",))
    accepted = accepted.withColumn("line", F.unhex(F.sha2("line", 256)))  # only counted, so its digest will do
    grouped = accepted.groupBy("id").agg(
        F.count_distinct("path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line").alias("distinct_lines"),
    )
    return grouped.where(F.col("files") >= 2)


DUPLICATE_RELEASE_IDS_SQL = with_ctes(
    RELEASES_CTE,
    body="SELECT id, count(DISTINCT path) AS files, count(*) AS lines, count(DISTINCT line) AS distinct_lines"
    " FROM accepted GROUP BY id HAVING count(DISTINCT path) >= 2",
)
