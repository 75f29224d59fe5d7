"""Profile jobs: summaries of the accepted catalogue by artist, label, genre and decade.

All are grouped aggregations over accepted release lines with map-side
combining; top-k reports rank aggregated rows with a window limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.functions.text import FIELD_SEP, decade_truncated, genre_tokens, split_exact, strict_int
from groovebase.operators.common import evaluate_once
from groovebase.operators.ranking import top_k_per_group
from groovebase.plans.sql_common import RELEASES_CTE, strict_int_sql, with_ctes
from groovebase.sources.lines import CatalogueTables
from groovebase.sources.releases import FIELD_COUNT, RELEASE_FIELDS, accepted_releases, classify_release_lines, release_core


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_releases(CatalogueTables(spark, data_dir).release_lines, positions=False)


def artist_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist id: first and last decade, decades active, labels used and release lines."""
    return _accepted(spark, data_dir).groupBy("artist_id").agg(
        F.min("decade").alias("first_decade"),
        F.max("decade").alias("last_decade"),
        F.count_distinct("decade").alias("decades"),
        F.count_distinct("label_id").alias("labels"),
        F.count(F.lit(1)).alias("lines"),
    )


ARTIST_CAREER_SPAN_SQL = with_ctes(
    RELEASES_CTE,
    body="SELECT artist_id, min(decade) AS first_decade, max(decade) AS last_decade, count(DISTINCT decade) AS decades,"
    " count(DISTINCT label_id) AS labels, count(*) AS lines FROM accepted GROUP BY artist_id",
)


def label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label id across decades: lines, distinct releases and artists, decade span."""
    return _accepted(spark, data_dir).groupBy("label_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("id").alias("releases"),
        F.count_distinct("artist_id").alias("artists"),
        F.count_distinct("decade").alias("decades"),
        F.min("decade").alias("first_decade"),
        F.max("decade").alias("last_decade"),
    )


LABEL_TOTALS_SQL = with_ctes(
    RELEASES_CTE,
    body="SELECT label_id, count(*) AS lines, count(DISTINCT id) AS releases, count(DISTINCT artist_id) AS artists,"
    " count(DISTINCT decade) AS decades, min(decade) AS first_decade, max(decade) AS last_decade"
    " FROM accepted GROUP BY label_id",
)


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade: lines, distinct releases, labels, artists and trimmed genres."""
    return _accepted(spark, data_dir).groupBy("decade").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("id").alias("releases"),
        F.count_distinct("label_id").alias("labels"),
        F.count_distinct("artist_id").alias("artists"),
        F.count_distinct("genre").alias("genres"),
    )


DECADE_SUMMARY_SQL = with_ctes(
    RELEASES_CTE,
    body="SELECT decade, count(*) AS lines, count(DISTINCT id) AS releases, count(DISTINCT label_id) AS labels,"
    " count(DISTINCT artist_id) AS artists, count(DISTINCT genre) AS genres FROM accepted GROUP BY decade",
)


def genre_decade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trimmed genre and decade: lines, distinct artists and distinct labels."""
    return _accepted(spark, data_dir).groupBy("genre", "decade").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("artist_id").alias("artists"),
        F.count_distinct("label_id").alias("labels"),
    )


GENRE_DECADE_COUNTS_SQL = with_ctes(
    RELEASES_CTE,
    body="SELECT genre, decade, count(*) AS lines, count(DISTINCT artist_id) AS artists,"
    " count(DISTINCT label_id) AS labels FROM accepted GROUP BY genre, decade",
)


def top_genres_per_decade(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` genres with most lines in each decade, ties by genre in code point order."""
    counts = _accepted(spark, data_dir).groupBy("decade", "genre").agg(F.count(F.lit(1)).alias("lines"))
    ranked = top_k_per_group(counts, ["decade"], [F.col("lines").desc(), F.col("genre")], k, rank_col="rank")
    return ranked.select("decade", "rank", "genre", "lines")


TOP_GENRES_PER_DECADE_SQL = with_ctes(
    RELEASES_CTE,
    "c AS (SELECT decade, genre, count(*) AS lines FROM accepted GROUP BY ALL)",
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY lines DESC, genre) AS INTEGER) AS rank FROM c)",
    body="SELECT decade, rank, genre, lines FROM r WHERE rank <= 5",
)


def top_artists_per_decade(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` artist ids with most lines in each decade across labels, ties by smaller id."""
    counts = _accepted(spark, data_dir).groupBy("decade", "artist_id").agg(F.count(F.lit(1)).alias("lines"))
    ranked = top_k_per_group(counts, ["decade"], [F.col("lines").desc(), F.col("artist_id")], k, rank_col="rank")
    return ranked.select("decade", "rank", "artist_id", "lines")


TOP_ARTISTS_PER_DECADE_SQL = with_ctes(
    RELEASES_CTE,
    "c AS (SELECT decade, artist_id, count(*) AS lines FROM accepted GROUP BY ALL)",
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY lines DESC, artist_id) AS INTEGER) AS rank FROM c)",
    body="SELECT decade, rank, artist_id, lines FROM r WHERE rank <= 10",
)


def top_artists_per_label(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` artist ids with most lines on each label, ties by smaller id."""
    counts = _accepted(spark, data_dir).groupBy("label_id", "artist_id").agg(F.count(F.lit(1)).alias("lines"))
    ranked = top_k_per_group(counts, ["label_id"], [F.col("lines").desc(), F.col("artist_id")], k, rank_col="rank")
    return ranked.select("label_id", "rank", "artist_id", "lines")


TOP_ARTISTS_PER_LABEL_SQL = with_ctes(
    RELEASES_CTE,
    "c AS (SELECT label_id, artist_id, count(*) AS lines FROM accepted GROUP BY ALL)",
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY label_id ORDER BY lines DESC, artist_id) AS INTEGER) AS rank FROM c)",
    body="SELECT label_id, rank, artist_id, lines FROM r WHERE rank <= 5",
)


def label_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, decade and ';'-token of the genre: lines yielding it and distinct artists."""
    accepted = _accepted(spark, data_dir)
    tokens = accepted.select(
        "label_id", "decade", "artist_id", F.explode(F.array_distinct(genre_tokens("genre"))).alias("genre")
    )
    return tokens.groupBy("label_id", "decade", "genre").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("artist_id").alias("artists")
    )


LABEL_GENRE_COUNTS_SQL = with_ctes(
    RELEASES_CTE,
    """t AS (SELECT label_id, decade, artist_id, unnest(list_distinct(string_split(genre, ';'))) AS genre
            FROM accepted)""",
    body="SELECT label_id, decade, genre, count(*) AS lines, count(DISTINCT artist_id) AS artists FROM t GROUP BY ALL",
)


def genre_separator_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed genres holding ';', which the rollup keeps whole and the report splits."""
    accepted = _accepted(spark, data_dir).where(F.col("genre").contains(";"))
    grouped = accepted.groupBy("genre").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("label_id").alias("labels")
    )
    return grouped.select("genre", "lines", "labels", genre_tokens("genre").alias("tokens"))


GENRE_SEPARATOR_CONFLICTS_SQL = with_ctes(
    RELEASES_CTE,
    body="SELECT genre, count(*) AS lines, count(DISTINCT label_id) AS labels, string_split(genre, ';') AS tokens"
    " FROM accepted WHERE contains(genre, ';') GROUP BY genre",
)


def genre_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed genres that differ only in letter case: one row per lower-cased form with 2+ spellings."""
    accepted = _accepted(spark, data_dir).withColumn("folded", F.lower("genre"))
    grouped = accepted.groupBy("folded").agg(
        F.sort_array(F.collect_set("genre")).alias("variants"), F.count(F.lit(1)).alias("lines")
    )
    return grouped.where(F.size("variants") >= 2)


GENRE_SPELLING_VARIANTS_SQL = with_ctes(
    RELEASES_CTE,
    body="SELECT lower(genre) AS folded, list_sort(list_distinct(list(genre))) AS variants, count(*) AS lines"
    " FROM accepted GROUP BY lower(genre) HAVING count(DISTINCT genre) >= 2",
)


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids that appear under two or more exact spellings."""
    grouped = _accepted(spark, data_dir).groupBy("artist_id").agg(
        F.sort_array(F.collect_set("artist_name")).alias("names"), F.count(F.lit(1)).alias("lines")
    )
    return grouped.where(F.size("names") >= 2)


ARTIST_NAME_VARIANTS_SQL = with_ctes(
    RELEASES_CTE,
    body="SELECT artist_id, list_sort(list_distinct(list(artist_name))) AS names, count(*) AS lines"
    " FROM accepted GROUP BY artist_id HAVING count(DISTINCT artist_name) >= 2",
)


def release_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release status (field 2, exact text) and decade: lines, distinct releases and labels.

    Shows how much of the accepted catalogue is, for example, draft or deleted
    rather than accepted releases.
    """
    parsed = classify_release_lines(CatalogueTables(spark, data_dir).release_lines, carry=())
    accepted = parsed.where(F.col("reason").isNull()).withColumn("decade", decade_truncated("release_date"))
    return accepted.groupBy("status", "decade").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("id").alias("releases"),
        F.count_distinct("label_id").alias("labels"),
    )


RELEASE_STATUS_SUMMARY_SQL = with_ctes(
    RELEASES_CTE,
    body="SELECT status, decade, count(*) AS lines, count(DISTINCT id) AS releases, count(DISTINCT label_id) AS labels"
    " FROM accepted GROUP BY status, decade",
)


def release_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the twelve fields: empty values, integers, distinct values, lengths and the most frequent value.

    Covers every line with twelve fields, whatever they hold. Lines are counted by
    field and value before anything else, so each different value is looked at
    once. Of equally frequent values the largest is named.
    """
    lines = CatalogueTables(spark, data_dir).release_lines.select(split_exact(release_core(), FIELD_SEP).alias("fields"))
    values = evaluate_once(lines).where(F.size("fields") == FIELD_COUNT).select(F.posexplode("fields").alias("position", "value"))
    counted = values.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    lines_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return counted.groupBy("position").agg(
        F.element_at(F.array(*map(F.lit, RELEASE_FIELDS)), F.col("position") + 1).alias("name"),
        lines_where(F.col("value") == "").alias("empty"),
        lines_where(strict_int("value").isNotNull()).alias("integers"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(F.length("value")).alias("shortest"),
        F.max(F.length("value")).alias("longest"),
        F.max(F.struct("n", "value")).alias("top"),
    ).select("position", "name", "empty", "integers", "distinct_values", "shortest", "longest", F.col("top.value").alias("top_value"), F.col("top.n").alias("top_lines"))


RELEASE_FIELD_PROFILE_SQL = with_ctes(
    RELEASES_CTE,
    f"""v AS (SELECT unnest(range(12)) AS position, unnest({RELEASE_FIELDS}) AS name, unnest(f) AS value
          FROM rl_split WHERE len(f) = 12)""",
    "c AS (SELECT position, name, value, count(*) AS n FROM v GROUP BY ALL)",
    f"""p AS (SELECT CAST(position AS INTEGER) AS position, name, count(*) FILTER (WHERE value = '') AS empty,
               count({strict_int_sql('value')}) AS integers, count(DISTINCT value) AS distinct_values,
               CAST(min(length(value)) AS INTEGER) AS shortest, CAST(max(length(value)) AS INTEGER) AS longest FROM v GROUP BY ALL)""",
    body="SELECT p.*, t.value AS top_value, t.n AS top_lines FROM p"
    " JOIN (SELECT position, value, n FROM c QUALIFY row_number() OVER (PARTITION BY position ORDER BY n DESC, value DESC) = 1) t USING (position)",
)
