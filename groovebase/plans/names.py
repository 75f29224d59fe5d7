"""Artist names: which one an artist had when, and names that are probably misspelt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovebase.operators.edits import close_pairs
from groovebase.plans.sql_common import RELEASES_CTE, with_ctes
from groovebase.session import stored
from groovebase.sources.lines import CatalogueTables
from groovebase.sources.releases import accepted_releases


def name_history(accepted: DataFrame) -> DataFrame:
    """``artist_id, artist_name, valid_from, valid_to, lines, other_names`` for every period with one name.

    An artist's name at a moment is that of the last line that had arrived by
    then. Lines are first counted by artist, landing time and name, so the windows
    see one row per artist and landing time, however many lines an artist has.
    """
    names = accepted.groupBy("artist_id", "arrived", "artist_name").agg(
        F.max(F.struct("path", "byte_pos")).alias("last"), F.count(F.lit(1)).alias("n")
    )
    states = names.groupBy("artist_id", "arrived").agg(F.max(F.struct("last", "artist_name", "n")).alias("top"), F.sum("n").alias("lines"))
    by_time = Window.partitionBy("artist_id").orderBy("arrived")
    before = F.lag("top.artist_name").over(by_time)
    started = F.when(before.isNull() | (before != F.col("top.artist_name")), F.col("arrived"))
    # Within a period every landing time ends with the period's name, so its count there is that of the lines under this name.
    periods = states.withColumn("started", started).select(
        "artist_id", F.col("top.artist_name").alias("artist_name"), "lines", (F.col("lines") - F.col("top.n")).alias("others"),
        F.last("started", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("valid_from"),
    )
    whole = periods.groupBy("artist_id", "valid_from", "artist_name").agg(F.sum("lines").alias("lines"), F.sum("others").alias("other_names"))
    ended = F.lead("valid_from").over(Window.partitionBy("artist_id").orderBy("valid_from"))
    return whole.select("artist_id", "artist_name", "valid_from", ended.alias("valid_to"), "lines", "other_names")


def names_at(history: DataFrame, rows: DataFrame, moment: str) -> DataFrame:
    """``rows`` with the ``artist_name`` that their ``artist_id`` had at ``moment``, null before its first line."""
    then = rows[moment]
    valid = (history.valid_from <= then) & (history.valid_to.isNull() | (then < history.valid_to))
    return rows.join(history, (rows.artist_id == history.artist_id) & valid, "left").select(rows["*"], history.artist_name)


def artist_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist's names over time, with the lines that arrived in each period and those under another name."""
    return name_history(accepted_releases(CatalogueTables(spark, data_dir).release_lines, keep=("arrived",)))


ARTIST_NAME_HISTORY_SQL = with_ctes(
    RELEASES_CTE,
    "states AS (SELECT artist_id, arrived, arg_max(artist_name, (path, byte_pos)) AS name FROM accepted GROUP BY ALL)",
    "changes AS (SELECT *, lag(name) OVER (PARTITION BY artist_id ORDER BY arrived) AS before FROM states)",
    """periods AS (SELECT artist_id, name, arrived AS valid_from,
                       lead(arrived) OVER (PARTITION BY artist_id ORDER BY arrived) AS valid_to
                FROM changes WHERE before IS DISTINCT FROM name)""",
    body="SELECT p.artist_id, name AS artist_name, valid_from, valid_to, count(*) AS lines,"
    " count(*) FILTER (WHERE a.artist_name <> name) AS other_names FROM periods p JOIN accepted a"
    " ON a.artist_id = p.artist_id AND arrived >= valid_from AND (valid_to IS NULL OR arrived < valid_to) GROUP BY ALL",
)


def artist_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names, ignoring case and spacing, that one or two typing errors turn into each other, with the artist ids of both."""
    accepted = accepted_releases(CatalogueTables(spark, data_dir).release_lines, positions=False)
    plain = F.trim(F.regexp_replace(F.lower("artist_name"), r"[\x00-\x20]+", " "))
    names = stored(
        accepted.select(plain.alias("name"), "artist_id").where("name != ''").groupBy("name").agg(F.sort_array(F.collect_set("artist_id")).alias("ids")),
        "artist-names",
    )
    pairs = close_pairs(names, "name").withColumnsRenamed({"text_a": "name_a", "text_b": "name_b"})
    of_a, of_b = (names.select(F.col("name").alias(f"name_{side}"), F.col("ids").alias(f"ids_{side}")) for side in "ab")
    return pairs.join(of_a, "name_a").join(of_b, "name_b").select("name_a", "name_b", "distance", "ids_a", "ids_b")
