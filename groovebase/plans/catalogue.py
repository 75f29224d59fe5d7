"""Catalogue jobs: the current state of the releases, and what new or late deliveries change.

Lines are combined per group in the scan tasks before anything is shuffled;
what is then joined or ranked are totals per release, label or genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.functions.text import trim_genre
from groovebase.operators.ranking import rank_by_value
from groovebase.plans.ingest import late_files
from groovebase.plans.reports import clean_labels
from groovebase.plans.sql_common import CTRL_SQL, LABELS_CTE, RELEASES_CTE, ROLLUPS_CTE, with_ctes
from groovebase.session import work_folder
from groovebase.sinks.text import forget_table
from groovebase.sources.lines import CatalogueTables
from groovebase.sources.releases import GROUP_KEY, accepted_releases, parse_release_lines
from groovebase.sources.rollups import parse_rollup_lines

NEWEST_FIELDS = ["status", "title", "artist_id", "artist_name", "label_id", "format", "country"]


def current_releases(lines: DataFrame) -> DataFrame:
    """One row per release id: the fields of its newest line, all its genres and styles, and whether its lines disagree.

    The newest line is the last by file path, which carries the batch date, and
    byte position. Lines without an id are left out.
    """
    accepted = parse_release_lines(lines).where("id != ''").withColumnRenamed("release_date", "year")
    differs = [F.min(name) != F.max(name) for name in ("artist_id", "label_id", "year")]
    style = trim_genre("style")
    releases = accepted.groupBy("id").agg(
        F.max(F.struct("path", "byte_pos", *NEWEST_FIELDS, "year")).alias("newest"),
        F.sort_array(F.collect_set(trim_genre("genre"))).alias("genres"),
        F.sort_array(F.collect_set(F.when(style != "", style))).alias("styles"),
        F.count(F.lit(1)).alias("lines"),
        (differs[0] | differs[1] | differs[2]).alias("conflict"),
    )
    newest = [F.col("newest")[name].alias(name) for name in (*NEWEST_FIELDS, "year")]
    return releases.select("id", *newest, "genres", "styles", "lines", "conflict")


def release_catalogue(spark: SparkSession, data_dir: str, table: str = "release_catalogue") -> DataFrame:
    """The current catalogue, one row per release, written as ``table``, which then no longer names the earlier one.

    Its files go to a new folder under the session's checkpoint folder. The table
    is switched to them once they are complete, so a failed run leaves it as it was.
    """
    catalogue = current_releases(CatalogueTables(spark, data_dir).release_lines)
    path = work_folder(spark, "release-catalogue")
    catalogue.write.parquet(path)
    forget_table(spark, table)
    return spark.catalog.createTable(table, path=path, source="parquet", schema=catalogue.schema)


RELEASE_CATALOGUE_SQL = with_ctes(
    RELEASES_CTE,
    f"named AS (SELECT *, trim(style, {CTRL_SQL}) AS cut_style, (path, byte_pos) AS place FROM accepted WHERE id <> '')",
    body="SELECT id, arg_max(status, place) AS status, arg_max(title, place) AS title, arg_max(artist_id, place) AS artist_id,"
    " arg_max(artist_name, place) AS artist_name, arg_max(label_id, place) AS label_id, arg_max(format, place) AS format,"
    " arg_max(country, place) AS country, arg_max(release_date, place) AS year,"
    " list_sort(list_distinct(list(genre))) AS genres,"
    " coalesce(list_sort(list_distinct(list(cut_style) FILTER (WHERE cut_style <> ''))), []) AS styles, count(*) AS lines,"
    " count(DISTINCT (artist_id, label_id, release_date)) > 1 AS conflict FROM named GROUP BY id",
)


def late_file_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup groups that late files add lines to: counts without and with those files, and the genres they bring."""
    lines = CatalogueTables(spark, data_dir).release_lines
    # Lines are combined per file before the late files are joined.
    per_file = accepted_releases(lines).groupBy("path", *GROUP_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("genre").alias("genres")
    )
    late = late_files(lines).select("path", F.lit(True).alias("late"))
    flagged = per_file.join(late, "path", "left").withColumn("late", F.coalesce("late", F.lit(False)))
    genres = lambda of_late: F.flatten(F.collect_set(F.when(F.col("late") == of_late, F.col("genres"))))
    groups = flagged.groupBy(*GROUP_KEY).agg(
        F.sum(F.when(F.col("late"), 0).otherwise(F.col("n"))).alias("count_before"),
        F.sum("n").alias("count_after"),
        F.sort_array(F.array_except(genres(True), genres(False))).alias("new_genres"),
    )
    return groups.where("count_after > count_before")


LATE_FILE_CORRECTIONS_SQL = with_ctes(
    RELEASES_CTE,
    """files AS (SELECT path, min(arrived) AS arrived,
                     TRY_CAST(nullif(regexp_extract(path, 'batch=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS batch_date
              FROM release_lines GROUP BY path)""",
    """late AS (SELECT path FROM files a
             WHERE EXISTS (SELECT 1 FROM files b WHERE b.batch_date > a.batch_date AND b.arrived < a.arrived))""",
    "flagged AS (SELECT *, path IN (SELECT path FROM late) AS is_late FROM accepted)",
    """fresh AS (SELECT label_id, artist_id, decade, genre FROM flagged GROUP BY ALL HAVING bool_and(is_late))""",
    "added AS (SELECT label_id, artist_id, decade, list(genre ORDER BY genre) AS new_genres FROM fresh GROUP BY ALL)",
    """counts AS (SELECT label_id, artist_id, decade, count(*) FILTER (WHERE NOT is_late) AS count_before,
                      count(*) AS count_after FROM flagged GROUP BY ALL HAVING bool_or(is_late))""",
    body="SELECT c.*, coalesce(a.new_genres, []) AS new_genres FROM counts c"
    " LEFT JOIN added a USING (label_id, artist_id, decade)",
)


def report_changes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Labels among a decade's top ``k`` in the stored rollup or once the landed releases are added, with both ranks."""
    tables = CatalogueTables(spark, data_dir)
    stored = parse_rollup_lines(tables.rollup_lines).dropna(subset=["decade", "label_id", "albums_count"])
    landed = accepted_releases(tables.release_lines, positions=False)
    before = stored.groupBy("decade", "label_id").agg(F.sum("albums_count").alias("count_before"))
    added = landed.groupBy("decade", "label_id").agg(F.count(F.lit(1)).alias("added"))
    counts = before.unionByName(added, allowMissingColumns=True).groupBy("decade", "label_id").agg(
        F.sum("count_before").alias("count_before"),
        (F.coalesce(F.sum("count_before"), F.lit(0)) + F.coalesce(F.sum("added"), F.lit(0))).alias("count_after"),
    )
    known = counts.join(clean_labels(tables), "label_id")
    ranked = rank_by_value(rank_by_value(known, ["decade"], "count_before", "rank_before"), ["decade"], "count_after", "rank_after")
    ranked = ranked.withColumn("rank_before", F.when(F.col("count_before").isNotNull(), F.col("rank_before")))
    was, now = F.coalesce(F.col("rank_before") <= k, F.lit(False)), F.col("rank_after") <= k
    change = (
        F.when(now & ~was, "entered").when(was & ~now, "left")
        .when(F.col("rank_before") != F.col("rank_after"), "moved").otherwise("same")
    )
    return ranked.where(was | now).select(
        "decade", "label_id", "label_name", "count_before", "count_after", "rank_before", "rank_after", change.alias("change")
    )


REPORT_CHANGES_SQL = with_ctes(
    RELEASES_CTE,
    ROLLUPS_CTE,
    LABELS_CTE,
    """old AS (SELECT decade, label_id, CAST(sum(albums_count) AS BIGINT) AS count_before FROM rollup_parsed
            WHERE decade IS NOT NULL AND label_id IS NOT NULL AND albums_count IS NOT NULL GROUP BY ALL)""",
    "new AS (SELECT decade, label_id, count(*) AS n FROM accepted GROUP BY ALL)",
    """c AS (SELECT decade, label_id, label_name, count_before, coalesce(count_before, 0) + coalesce(n, 0) AS count_after
          FROM old FULL JOIN new USING (decade, label_id) JOIN labels_clean USING (label_id))""",
    """r AS (SELECT *, CAST(CASE WHEN count_before IS NOT NULL THEN
                 rank() OVER (PARTITION BY decade ORDER BY count_before DESC NULLS LAST) END AS INTEGER) AS rank_before,
                 CAST(rank() OVER (PARTITION BY decade ORDER BY count_after DESC) AS INTEGER) AS rank_after FROM c)""",
    body="SELECT decade, label_id, label_name, count_before, count_after, rank_before, rank_after,"
    " CASE WHEN coalesce(rank_before, 4) > 3 THEN 'entered' WHEN rank_after > 3 THEN 'left'"
    " WHEN rank_before <> rank_after THEN 'moved' ELSE 'same' END AS change"
    " FROM r WHERE rank_before <= 3 OR rank_after <= 3",
)


def label_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and decade: artists new to the catalogue, kept from the label's earlier decades, or won from other labels."""
    accepted = accepted_releases(CatalogueTables(spark, data_dir).release_lines, positions=False)
    signed = accepted.groupBy("label_id", "artist_id").agg(F.collect_set("decade").alias("decades"))
    first = signed.groupBy("artist_id").agg(F.min(F.array_min("decades")).alias("first_decade"))
    active = signed.join(first, "artist_id").select(
        "label_id", "first_decade", F.array_min("decades").alias("joined"), F.explode("decades").alias("decade")
    )
    debut, kept = F.col("decade") == F.col("first_decade"), F.col("decade") > F.col("joined")
    return active.groupBy("label_id", "decade").agg(
        F.count(F.lit(1)).alias("artists"),
        F.count_if(debut).alias("debuts"),
        F.count_if(kept).alias("kept"),
        F.count_if(~debut & ~kept).alias("won"),
    )


LABEL_ROSTER_CHANGES_SQL = with_ctes(
    RELEASES_CTE,
    "t AS (SELECT DISTINCT label_id, artist_id, decade FROM accepted)",
    """f AS (SELECT *, EXISTS (SELECT 1 FROM t e WHERE e.artist_id = t.artist_id AND e.decade < t.decade) AS known,
                 EXISTS (SELECT 1 FROM t e WHERE e.artist_id = t.artist_id AND e.label_id = t.label_id
                         AND e.decade < t.decade) AS here FROM t)""",
    body="SELECT label_id, decade, count(*) AS artists, count(*) FILTER (WHERE NOT known) AS debuts,"
    " count(*) FILTER (WHERE here) AS kept, count(*) FILTER (WHERE known AND NOT here) AS won FROM f GROUP BY ALL",
)


def reissued_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles, ignoring case and spacing, that one artist released under two or more release ids."""
    accepted = parse_release_lines(CatalogueTables(spark, data_dir).release_lines)
    title = F.trim(F.regexp_replace(F.lower("title"), r"[\x00-\x20]+", " "))
    named = accepted.select("id", "artist_id", "label_id", "release_date", title.alias("title")).where("id != '' AND title != ''")
    titles = named.groupBy("artist_id", "title").agg(
        F.count_distinct("id").alias("releases"),
        F.sort_array(F.collect_set("label_id")).alias("labels"),
        F.min("release_date").alias("first_year"),
        F.max("release_date").alias("last_year"),
    )
    return titles.where("releases >= 2")


REISSUED_TITLES_SQL = with_ctes(
    RELEASES_CTE,
    """t AS (SELECT id, artist_id, label_id, release_date,
                 trim(regexp_replace(lower(title), '[\\x00-\\x20]+', ' ', 'g'), ' ') AS title FROM accepted WHERE id <> '')""",
    body="SELECT artist_id, title, count(DISTINCT id) AS releases, list_sort(list_distinct(list(label_id))) AS labels,"
    " min(release_date) AS first_year, max(release_date) AS last_year FROM t WHERE title <> ''"
    " GROUP BY artist_id, title HAVING count(DISTINCT id) >= 2",
)


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each two genres found on one release: releases with both, and their share of those with either.

    Releases are first counted by their whole set of genres, so pairs are only
    made once per different set.
    """
    accepted = accepted_releases(CatalogueTables(spark, data_dir).release_lines, positions=False).where("id != ''")
    releases = accepted.groupBy("id").agg(F.sort_array(F.collect_set("genre")).alias("genres"))
    sets = releases.groupBy("genres").agg(F.count(F.lit(1)).alias("n"))
    firsts = sets.select("n", "genres", F.posexplode("genres").alias("at", "genre_a"))
    pairs = firsts.select("n", "genre_a", F.explode(F.expr("slice(genres, at + 1, size(genres))")).alias("genre_b"))
    # A genre paired with itself counts its releases.
    counts = pairs.groupBy("genre_a", "genre_b").agg(F.sum("n").alias("releases"))
    alone = counts.where("genre_a = genre_b")
    of_a = alone.select("genre_a", F.col("releases").alias("with_a"))
    of_b = alone.select("genre_b", F.col("releases").alias("with_b"))
    both = counts.where("genre_a != genre_b").join(of_a, "genre_a").join(of_b, "genre_b")
    return both.select("genre_a", "genre_b", "releases", F.expr("releases / (with_a + with_b - releases)").alias("overlap"))


GENRE_PAIRS_SQL = with_ctes(
    RELEASES_CTE,
    "g AS (SELECT DISTINCT id, genre FROM accepted WHERE id <> '')",
    "n AS (SELECT genre, count(*) AS n FROM g GROUP BY genre)",
    """p AS (SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS releases
          FROM g a JOIN g b ON a.id = b.id AND a.genre < b.genre GROUP BY ALL)""",
    body="SELECT p.*, releases / (x.n + y.n - releases) AS overlap FROM p"
    " JOIN n x ON x.genre = genre_a JOIN n y ON y.genre = genre_b",
)
