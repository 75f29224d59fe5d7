"""Audit jobs: a second computation of the rollup, and its comparison with the first.

The audit counts distinct release ids and floors decades; the rollup counts
lines and truncates decades. These jobs run both over the same input and show
where they part, on the raw release text and on the CSV sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.operators import audit as audit_ops
from groovebase.operators.ranking import first_row, rows_at_max
from groovebase.plans.sql_common import RELEASES_CTE, with_ctes
from groovebase.sources.csv_sample import parse_release_csv
from groovebase.sources.lines import CatalogueTables
from groovebase.sources.releases import GROUP_KEY, accepted_releases

# The artist name looked up by the name-lookup jobs unless another is given.
DEFAULT_ARTIST = "Velvet Quarry Choir"

AUDIT_KEY = ["label_id", "artist_id", "decade"]


def _release_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = accepted_releases(CatalogueTables(spark, data_dir).release_lines)
    return accepted.select(
        "path", "byte_pos", "id", "artist_id", "artist_name", "label_id",
        F.col("decade_floored").alias("decade"), F.col("raw_genre").alias("genre"),
    )


def artist_decade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit rules applied to the full raw release text."""
    return audit_ops.audit_groups(_release_audit_rows(spark, data_dir), AUDIT_KEY)


ARTIST_DECADE_AUDIT_SQL = with_ctes(
    RELEASES_CTE,
    """firsts AS (SELECT label_id, artist_id, decade_floored AS decade, raw_genre, min((path, byte_pos)) AS p
                 FROM accepted GROUP BY ALL)""",
    """g AS (SELECT label_id, artist_id, decade, list(raw_genre ORDER BY p) AS unique_genres FROM firsts GROUP BY ALL)""",
    """h AS (SELECT label_id, artist_id, decade_floored AS decade, arg_min(artist_name, (path, byte_pos)) AS artist_name,
                   count(DISTINCT id) AS num_records FROM accepted GROUP BY ALL)""",
    body="SELECT h.label_id, h.artist_id, h.decade, h.artist_name, h.num_records, g.unique_genres FROM h"
    " JOIN g USING (label_id, artist_id, decade)",
)


def reconcile_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups where the line-counting rollup and the distinct-id audit disagree or only one has the group.

    The decade is null where the floored one, -2147483650, fits no 32-bit number.
    """
    accepted = accepted_releases(CatalogueTables(spark, data_dir).release_lines, positions=False)
    # One scan: lines are first combined per (label, artist, both decades, id);
    # both sides aggregate that one result, so its shuffle is reused, not rebuilt.
    # Both branches read ``n`` (the filter holds for every combined row), so
    # column pruning leaves the two subtrees equal and Spark reuses the shuffle.
    per_id = accepted.groupBy("label_id", "artist_id", "decade", "decade_floored", "id").agg(
        F.count(F.lit(1)).alias("n")
    ).where(F.col("n") > 0)
    rollup = per_id.groupBy(*GROUP_KEY).agg(F.sum("n").alias("albums_count"))
    audit = per_id.groupBy("label_id", "artist_id", F.col("decade_floored").alias("decade")).agg(
        F.count_distinct("id").alias("num_records")
    )
    both = rollup.join(audit, AUDIT_KEY, "full_outer")
    return both.where(~F.col("albums_count").eqNullSafe(F.col("num_records"))).select(
        "label_id", "artist_id", F.col("decade").try_cast("int").alias("decade"), "albums_count", "num_records"
    )


RECONCILE_ROLLUPS_SQL = with_ctes(
    RELEASES_CTE,
    "r AS (SELECT label_id, artist_id, decade, count(*) AS albums_count FROM accepted GROUP BY ALL)",
    """a AS (SELECT label_id, artist_id, decade_floored AS decade, count(DISTINCT id) AS num_records
            FROM accepted GROUP BY ALL)""",
    body="SELECT label_id, artist_id, TRY_CAST(decade AS INTEGER) AS decade, r.albums_count, a.num_records FROM r FULL OUTER JOIN a"
    " USING (label_id, artist_id, decade) WHERE r.albums_count IS DISTINCT FROM a.num_records",
)


def artist_lookup_compare(spark: SparkSession, data_dir: str, name: str = DEFAULT_ARTIST) -> DataFrame:
    """For one artist name: group count and release total under the rollup rules and the audit rules.

    The lines are read once: they are combined per (label, artist, both
    decades, id) into a line count, the first (position, name) and whether the
    name occurs. Both rule sets aggregate that one result; the filter below
    reads every combined column (it holds for every row), so the two branches
    share one shuffle.
    """
    accepted = accepted_releases(CatalogueTables(spark, data_dir).release_lines)
    first_stage = accepted.groupBy("label_id", "artist_id", "decade", "decade_floored", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("path", "byte_pos", F.col("artist_name").alias("_name"))).alias("_first"),
        F.max(F.col("artist_name") == F.lit(name)).alias("_hit"),
    ).where((F.col("n") > 0) & F.col("_first").isNotNull() & F.col("_hit").isNotNull())
    rollup = first_stage.groupBy(*GROUP_KEY).agg(F.sum("n").alias("n"), F.max("_hit").alias("hit"))
    rollup_side = rollup.where(F.col("hit")).agg(
        F.count(F.lit(1)).alias("rollup_groups"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rollup_releases")
    )
    audit = first_stage.groupBy("label_id", "artist_id", F.col("decade_floored").alias("decade")).agg(
        F.min("_first")["_name"].alias("artist_name"), F.count_distinct("id").alias("num_records")
    )
    audit_side = audit_ops.name_lookup(audit, name).select(F.struct("groups", "releases")).scalar()
    # The rollup side is a global aggregate (exactly one row); both audit figures
    # come from one scalar subquery.
    return rollup_side.select(
        F.lit(name).alias("artist_name"),
        "rollup_groups",
        "rollup_releases",
        audit_side["groups"].alias("audit_groups"),
        audit_side["releases"].alias("audit_releases"),
    )


ARTIST_LOOKUP_COMPARE_SQL = with_ctes(
    RELEASES_CTE,
    """r AS (SELECT label_id, artist_id, decade, count(*) AS n, bool_or(artist_name = 'Velvet Quarry Choir') AS hit
            FROM accepted GROUP BY ALL)""",
    """a AS (SELECT label_id, artist_id, decade_floored AS decade, arg_min(artist_name, (path, byte_pos)) AS nm,
                   count(DISTINCT id) AS num_records FROM accepted GROUP BY ALL)""",
    body="""SELECT 'Velvet Quarry Choir' AS artist_name,
  (SELECT count(*) FROM r WHERE hit) AS rollup_groups,
  (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM r WHERE hit) AS rollup_releases,
  (SELECT count(*) FROM a WHERE nm = 'Velvet Quarry Choir') AS audit_groups,
  (SELECT CAST(coalesce(sum(num_records), 0) AS BIGINT) FROM a WHERE nm = 'Velvet Quarry Choir') AS audit_releases""",
)


def decade_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines whose truncated and floored decades differ (negative years off the decade).

    The floored decade of the eight smallest 32-bit years fits no 32-bit number and is null.
    """
    accepted = accepted_releases(CatalogueTables(spark, data_dir).release_lines)
    return accepted.where(F.col("decade") != F.col("decade_floored")).select(
        "path",
        "byte_pos",
        "release_date",
        F.col("decade").alias("decade_truncated"),
        F.col("decade_floored").try_cast("int").alias("decade_floored"),
    )


DECADE_RULE_DISAGREEMENTS_SQL = with_ctes(
    RELEASES_CTE,
    body="SELECT path, byte_pos, release_date, decade AS decade_truncated,"
    " TRY_CAST(decade_floored AS INTEGER) AS decade_floored FROM accepted WHERE decade <> decade_floored",
)


def _csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = audit_ops.csv_audit_rows(parse_release_csv(CatalogueTables(spark, data_dir).release_csv))
    return audit_ops.audit_groups(rows, AUDIT_KEY)


def csv_artist_decade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit rollup on the CSV sample: distinct ids and untrimmed genres per group."""
    return _csv_audit(spark, data_dir)


def audit_busiest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All CSV-audit groups tied for the largest number of distinct releases."""
    return rows_at_max(_csv_audit(spark, data_dir), "num_records").select(*AUDIT_KEY, "artist_name", "num_records")


def audit_busiest_group_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres of the first busiest CSV-audit group in group-key order."""
    busiest = rows_at_max(_csv_audit(spark, data_dir), "num_records")
    return first_row(busiest, [F.col(c) for c in AUDIT_KEY]).select(*AUDIT_KEY, "unique_genres")


def artist_group_count(spark: SparkSession, data_dir: str, name: str = DEFAULT_ARTIST) -> DataFrame:
    """Number of CSV-audit groups whose first name is exactly ``name``."""
    return audit_ops.name_lookup(_csv_audit(spark, data_dir), name).select("artist_name", "groups")


def artist_release_total(spark: SparkSession, data_dir: str, name: str = DEFAULT_ARTIST) -> DataFrame:
    """Sum of distinct-release counts over CSV-audit groups named exactly ``name``."""
    return audit_ops.name_lookup(_csv_audit(spark, data_dir), name).select("artist_name", "releases")
