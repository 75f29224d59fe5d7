"""Label and report jobs: the cleaned label dimension and the top-labels reports.

Every report joins aggregated totals (a few rows per label and decade) to the
cleaned dimension, never raw lines, so the join moves little data whatever the
dimension's size; Spark broadcasts the dimension only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.functions.text import genre_tokens
from groovebase.operators import labels as label_ops
from groovebase.operators import report as report_ops
from groovebase.operators.ranking import rank_by_value, top_k_per_group
from groovebase.operators.rollup import rollup_artist_decades
from groovebase.plans.sql_common import LABELS_CTE, RELEASES_CTE, ROLLUPS_CTE, with_ctes
from groovebase.runs import new_run
from groovebase.session import work_folder
from groovebase.sinks.text import read_report_json, write_report_json
from groovebase.sources.labels import dropped_label_lines, parse_label_lines
from groovebase.sources.lines import CatalogueTables
from groovebase.sources.releases import accepted_releases
from groovebase.sources.rollups import parse_rollup_lines


def clean_labels(tables: CatalogueTables) -> DataFrame:
    return label_ops.dedupe_labels(parse_label_lines(tables.label_lines))


def dedupe_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label dimension with null ids dropped and one name per id (smallest, null first)."""
    return clean_labels(CatalogueTables(spark, data_dir))


DEDUPE_LABELS_SQL = with_ctes(LABELS_CTE, body="SELECT * FROM labels_clean")


def parse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw label line as typed rows, invalid ids as null, nothing dropped."""
    return parse_label_lines(CatalogueTables(spark, data_dir).label_lines)


PARSE_LABEL_LINES_SQL = with_ctes(LABELS_CTE, body="SELECT * FROM labels_parsed")


def label_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label lines whose id cannot be read, which deduplication silently drops."""
    return dropped_label_lines(CatalogueTables(spark, data_dir).label_lines)


LABEL_LINES_DROPPED_SQL = with_ctes(
    LABELS_CTE,
    body="SELECT l.path, l.byte_pos, l.line FROM label_lines l JOIN labels_parsed p USING (path, byte_pos)"
    " WHERE p.label_id IS NULL",
)


def label_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ids named in more than one way, with the name deduplication keeps."""
    return label_ops.label_name_conflicts(parse_label_lines(CatalogueTables(spark, data_dir).label_lines))


LABEL_NAME_CONFLICTS_SQL = with_ctes(
    LABELS_CTE,
    """g AS (SELECT label_id, count(*) AS lines,
                list_sort(list_distinct(list(label_name) FILTER (WHERE label_name IS NOT NULL))) AS names,
                count(*) > count(label_name) AS has_null, min(label_name) AS mn
         FROM labels_parsed WHERE label_id IS NOT NULL GROUP BY label_id)""",
    body="SELECT label_id, lines, coalesce(names, []) AS names, has_null, CASE WHEN has_null THEN NULL ELSE mn END AS kept"
    " FROM g WHERE len(coalesce(names, [])) + CAST(has_null AS INTEGER) >= 2",
)


def _report_inputs(spark: SparkSession, data_dir: str):
    tables = CatalogueTables(spark, data_dir)
    return accepted_releases(tables.release_lines, positions=False), clean_labels(tables)


def top_labels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade, the three known labels with most accepted release lines, their artists and genres."""
    accepted, labels = _report_inputs(spark, data_dir)
    return report_ops.top_labels(rollup_artist_decades(accepted), labels)


_TOTALS_CTE = """totals AS (
  SELECT a.label_id, l.label_name, a.decade, count(*) AS releases_count, count(DISTINCT a.artist_id) AS artists_count
  FROM accepted a JOIN labels_clean l ON a.label_id = l.label_id GROUP BY ALL)"""

TOP_LABELS_REPORT_SQL = with_ctes(
    RELEASES_CTE,
    LABELS_CTE,
    _TOTALS_CTE,
    """toks AS (SELECT label_id, decade, list_sort(list_distinct(flatten(list(string_split(genre, ';'))))) AS genres
               FROM accepted GROUP BY ALL)""",
    """ranked AS (SELECT t.*, row_number() OVER (PARTITION BY decade ORDER BY releases_count DESC, label_id) AS rn
                 FROM totals t)""",
    body="SELECT r.label_name, r.decade, r.artists_count, r.releases_count, g.genres"
    " FROM ranked r JOIN toks g USING (label_id, decade) WHERE rn <= 3",
)


def label_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known label and decade: releases and distinct artists, the table behind the report."""
    accepted, labels = _report_inputs(spark, data_dir)
    stats = report_ops.label_decade_stats(rollup_artist_decades(accepted))
    return stats.join(labels, "label_id").select("label_id", "label_name", "decade", "releases_count", "artists_count")


LABEL_DECADE_TOTALS_SQL = with_ctes(RELEASES_CTE, LABELS_CTE, _TOTALS_CTE, body="SELECT * FROM totals")


def label_decade_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and decade (known or not): sorted distinct genre tokens after splitting on ';'."""
    accepted, _ = _report_inputs(spark, data_dir)
    return report_ops.label_decade_stats(rollup_artist_decades(accepted)).select("label_id", "decade", "genres")


LABEL_DECADE_GENRES_SQL = with_ctes(
    RELEASES_CTE,
    body="SELECT label_id, decade, list_sort(list_distinct(flatten(list(string_split(genre, ';'))))) AS genres"
    " FROM accepted GROUP BY ALL",
)


def _known_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, labels = _report_inputs(spark, data_dir)
    counts = accepted.groupBy("label_id", "decade").agg(F.count(F.lit(1)).alias("releases_count"))
    return counts.join(labels, "label_id")


def rank_labels_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known label ranked within its decade by release lines; tied labels share a rank."""
    ranked = rank_by_value(_known_label_counts(spark, data_dir), ["decade"], "releases_count")
    return ranked.select("label_id", "label_name", "decade", "releases_count", "rank")


RANK_LABELS_PER_DECADE_SQL = with_ctes(
    RELEASES_CTE,
    LABELS_CTE,
    _TOTALS_CTE,
    body="SELECT label_id, label_name, decade, releases_count,"
    " CAST(rank() OVER (PARTITION BY decade ORDER BY releases_count DESC) AS INTEGER) AS rank FROM totals",
)


def top_label_cut_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decades where the third and fourth labels tie, with every label at that count."""
    counts = _known_label_counts(spark, data_dir)
    ordered = top_k_per_group(counts, ["decade"], [F.col("releases_count").desc(), F.col("label_id")], 4, rank_col="_n")
    cut = ordered.groupBy("decade").agg(
        F.max(F.when(F.col("_n") == 3, F.col("releases_count"))).alias("c3"),
        F.max(F.when(F.col("_n") == 4, F.col("releases_count"))).alias("c4"),
    )
    tied = cut.where(F.col("c3") == F.col("c4")).select("decade", F.col("c3").alias("releases_count"))
    return counts.join(tied, ["decade", "releases_count"]).select("decade", "label_id", "label_name", "releases_count")


TOP_LABEL_CUT_TIES_SQL = with_ctes(
    RELEASES_CTE,
    LABELS_CTE,
    _TOTALS_CTE,
    "n AS (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY releases_count DESC, label_id) AS rn FROM totals)",
    """cut AS (SELECT decade, max(releases_count) FILTER (WHERE rn = 3) AS c3, max(releases_count) FILTER (WHERE rn = 4) AS c4
              FROM n GROUP BY decade)""",
    body="SELECT t.decade, t.label_id, t.label_name, t.releases_count FROM totals t JOIN cut c"
    " ON t.decade = c.decade AND c.c3 = c.c4 AND t.releases_count = c.c3",
)


def label_share_of_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known label's share of all accepted lines of a decade (unknown labels count in the total)."""
    accepted, labels = _report_inputs(spark, data_dir)
    counts = accepted.groupBy("label_id", "decade").agg(F.count(F.lit(1)).alias("releases_count"))
    decade_lines = counts.groupBy("decade").agg(F.sum("releases_count").alias("decade_lines"))
    known = counts.join(labels.select("label_id"), "label_id", "left_semi")
    return known.join(decade_lines, "decade").select(
        "label_id",
        "decade",
        "releases_count",
        "decade_lines",
        (F.col("releases_count") / F.col("decade_lines")).alias("share"),
    )


LABEL_SHARE_OF_DECADE_SQL = with_ctes(
    RELEASES_CTE,
    LABELS_CTE,
    "c AS (SELECT label_id, decade, count(*) AS releases_count FROM accepted GROUP BY ALL)",
    "d AS (SELECT decade, CAST(sum(releases_count) AS BIGINT) AS decade_lines FROM c GROUP BY decade)",
    body="SELECT c.label_id, c.decade, c.releases_count, d.decade_lines, c.releases_count / d.decade_lines AS share"
    " FROM c JOIN d USING (decade) WHERE c.label_id IN (SELECT label_id FROM labels_clean)",
)


def label_coverage_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade: accepted lines whose label the dimension knows, and those it does not."""
    accepted, labels = _report_inputs(spark, data_dir)
    counts = accepted.groupBy("label_id", "decade").agg(F.count(F.lit(1)).alias("n"))
    flagged = counts.join(labels.select("label_id", F.lit(True).alias("_known")), "label_id", "left")
    out = flagged.groupBy("decade").agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(F.col("_known"), F.col("n"))), F.lit(0)).alias("known")
    )
    return out.select(
        "decade",
        "lines",
        F.col("known").cast("long").alias("known"),
        (F.col("lines") - F.col("known")).cast("long").alias("unknown"),
        (F.col("known") / F.col("lines")).alias("coverage"),
    )


LABEL_COVERAGE_BY_DECADE_SQL = with_ctes(
    RELEASES_CTE,
    LABELS_CTE,
    """k AS (SELECT a.decade, (l.label_id IS NOT NULL) AS known FROM accepted a LEFT JOIN labels_clean l
            ON a.label_id = l.label_id)""",
    body="SELECT decade, count(*) AS lines, count(*) FILTER (WHERE known) AS known,"
    " count(*) FILTER (WHERE NOT known) AS unknown, (count(*) FILTER (WHERE known)) / count(*) AS coverage"
    " FROM k GROUP BY decade",
)


def unknown_label_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ids used by accepted releases but missing from the cleaned dimension."""
    accepted, labels = _report_inputs(spark, data_dir)
    # The dimension is far smaller than the lines; filtering first leaves few of them to count.
    unknown = accepted.select("label_id", "id", "decade").join(labels.select("label_id"), "label_id", "left_anti")
    return unknown.groupBy("label_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("id").alias("releases"),
        F.min("decade").alias("first_decade"),
        F.max("decade").alias("last_decade"),
    )


UNKNOWN_LABEL_RELEASES_SQL = with_ctes(
    RELEASES_CTE,
    LABELS_CTE,
    body="SELECT label_id, count(*) AS lines, count(DISTINCT id) AS releases, min(decade) AS first_decade,"
    " max(decade) AS last_decade FROM accepted WHERE label_id NOT IN (SELECT label_id FROM labels_clean)"
    " GROUP BY label_id",
)


def _stored_rows(tables: CatalogueTables) -> DataFrame:
    parsed = parse_rollup_lines(tables.rollup_lines)
    return parsed.select(
        "label_id",
        "artist_id",
        "decade",
        F.col("albums_count").cast("long").alias("albums_count"),
        genre_tokens("genres_list").alias("_tokens"),
    )


def top_labels_from_stored_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-labels report built from stored rollup text whose keys repeat and fields may be null."""
    tables = CatalogueTables(spark, data_dir)
    return report_ops.top_labels_from_rows(_stored_rows(tables), clean_labels(tables))


def top_labels_over_merged_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top labels over the stored rollup history plus the newly landed release files."""
    tables = CatalogueTables(spark, data_dir)
    stored = _stored_rows(tables).where(F.col("label_id").isNotNull() & F.col("decade").isNotNull())
    new = accepted_releases(tables.release_lines, positions=False).select(
        "label_id", "artist_id", "decade", F.lit(1).cast("long").alias("albums_count"), genre_tokens("genre").alias("_tokens")
    )
    rows = stored.unionByName(new)
    ranked = report_ops.rank_known_labels(report_ops.stored_label_decade_stats(rows), clean_labels(tables))
    return ranked.select(*report_ops.REPORT_COLUMNS)


def write_report_over_merged_rollup(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """The report over stored and new releases together, written as one ordered JSON Lines file and read back.

    The file goes to a new run below ``report_dir``, by default a new folder under the session's checkpoint folder.
    """
    report = new_run(report_dir or work_folder(spark, "merged-report"))
    write_report_json(top_labels_over_merged_rollup(spark, data_dir), report)
    return read_report_json(spark, report)


_STORED_RANKED = """ranked AS (SELECT t.*, row_number() OVER (PARTITION BY decade ORDER BY releases_count DESC NULLS LAST,
                                                            has_genres DESC, label_id) AS rn FROM totals t)"""

TOP_LABELS_FROM_STORED_ROLLUP_SQL = with_ctes(
    ROLLUPS_CTE,
    LABELS_CTE,
    """totals AS (SELECT r.label_id, l.label_name, r.decade, CAST(sum(r.albums_count) AS BIGINT) AS releases_count,
                        count(DISTINCT r.artist_id) AS artists_count,
                        max(r.genres_list IS NOT NULL) AS has_genres
                 FROM rollup_parsed r JOIN labels_clean l ON r.label_id = l.label_id GROUP BY ALL)""",
    """toks AS (SELECT label_id, decade, list_sort(list_distinct(list(t))) AS genres FROM (
                 SELECT label_id, decade, unnest(string_split(genres_list, ';')) AS t FROM rollup_parsed
                 WHERE genres_list IS NOT NULL) GROUP BY ALL)""",
    _STORED_RANKED,
    body="SELECT r.label_name, r.decade, r.artists_count, r.releases_count, g.genres FROM ranked r"
    " JOIN toks g ON r.label_id = g.label_id AND r.decade IS NOT DISTINCT FROM g.decade WHERE rn <= 3",
)

TOP_LABELS_OVER_MERGED_ROLLUP_SQL = with_ctes(
    ROLLUPS_CTE,
    RELEASES_CTE,
    LABELS_CTE,
    """rows AS (SELECT label_id, artist_id, decade, CAST(albums_count AS BIGINT) AS albums_count,
                      string_split(genres_list, ';') AS toks
               FROM rollup_parsed WHERE label_id IS NOT NULL AND decade IS NOT NULL
               UNION ALL
               SELECT label_id, artist_id, decade, 1, string_split(genre, ';') FROM accepted)""",
    """totals AS (SELECT r.label_id, l.label_name, r.decade, CAST(sum(r.albums_count) AS BIGINT) AS releases_count,
                        count(DISTINCT r.artist_id) AS artists_count,
                        max(r.toks IS NOT NULL) AS has_genres
                 FROM rows r JOIN labels_clean l ON r.label_id = l.label_id GROUP BY ALL)""",
    """toks AS (SELECT label_id, decade, list_sort(list_distinct(list(t))) AS genres FROM (
                 SELECT label_id, decade, unnest(toks) AS t FROM rows WHERE toks IS NOT NULL) GROUP BY ALL)""",
    _STORED_RANKED,
    body="SELECT r.label_name, r.decade, r.artists_count, r.releases_count, coalesce(g.genres, []) AS genres"
    " FROM ranked r LEFT JOIN toks g ON r.label_id = g.label_id AND r.decade = g.decade WHERE rn <= 3",
)
