"""Labels over the years: when they were active, when their output changed, and where its middle lies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovebase.operators.breaks import lasting_breaks
from groovebase.plans.sql_common import RELEASES_CTE, with_ctes
from groovebase.runs import complete_runs, new_run
from groovebase.session import work_folder
from groovebase.sources.lines import CatalogueTables
from groovebase.sources.releases import accepted_releases

QUARTILES = {"year_q1": 0.25, "year_median": 0.5, "year_q3": 0.75}

SKETCH_SIZE = 1000
"""Keeps the share of lines below a returned year within a quarter of a percent of the wanted one, four times better than
the one percent promised; labels with fewer lines are summarized exactly."""


def label_active_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's unbroken runs of years with releases: first and last year, and the distinct releases in between."""
    accepted = accepted_releases(CatalogueTables(spark, data_dir).release_lines, positions=False)
    releases = accepted.select("label_id", F.col("release_date").alias("year"), "id").distinct()
    years = releases.select("label_id", "year").distinct()
    # Successive years stay level with their place in the list, so each run keeps one difference.
    place = F.row_number().over(Window.partitionBy("label_id").orderBy("year"))
    runs = years.withColumn("run", F.col("year").cast("long") - place)
    return releases.join(runs, ["label_id", "year"]).groupBy("label_id", "run").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count_distinct("id").alias("releases")
    ).drop("run")


LABEL_ACTIVE_SPELLS_SQL = with_ctes(
    RELEASES_CTE,
    "y AS (SELECT DISTINCT label_id, release_date AS year FROM accepted)",
    """firsts AS (SELECT label_id, year AS first_year FROM y
                 WHERE NOT EXISTS (SELECT 1 FROM y b WHERE b.label_id = y.label_id AND b.year = y.year - 1))""",
    """lasts AS (SELECT label_id, year AS last_year FROM y
                WHERE NOT EXISTS (SELECT 1 FROM y b WHERE b.label_id = y.label_id AND b.year = y.year + 1))""",
    """spells AS (SELECT label_id, first_year, min(last_year) AS last_year FROM firsts JOIN lasts USING (label_id)
                 WHERE last_year >= first_year GROUP BY ALL)""",
    body="SELECT s.label_id, first_year, last_year, count(DISTINCT id) AS releases FROM spells s JOIN accepted a"
    " ON a.label_id = s.label_id AND a.release_date BETWEEN first_year AND last_year GROUP BY ALL",
)


def label_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in which a label's yearly number of releases changed for good, with the level before and after."""
    accepted = accepted_releases(CatalogueTables(spark, data_dir).release_lines, positions=False)
    yearly = accepted.groupBy("label_id", F.col("release_date").alias("year")).agg(F.count_distinct("id").alias("releases"))
    return lasting_breaks(yearly)


def add_year_summaries(lines: DataFrame, store: str) -> None:
    """Summarize the years of each label's lines and add the summaries to ``store``.

    Each call writes one new run: per label the number of accepted lines and a
    quantile sketch of their years. Earlier runs are neither read nor changed, so
    give each file to one call only.
    """
    accepted = accepted_releases(lines, positions=False)
    years = F.kll_sketch_agg_bigint(F.col("release_date").cast("long"), SKETCH_SIZE)
    accepted.groupBy("label_id").agg(F.count(F.lit(1)).alias("lines"), years.alias("years")).write.parquet(new_run(store))


def read_year_quantiles(spark: SparkSession, store: str) -> DataFrame:
    """Per label the lines of all runs and the quartiles of their years, from the stored summaries alone."""
    runs = complete_runs(spark, store)
    if not runs:
        return spark.createDataFrame([], "label_id int, lines bigint, " + ", ".join(f"{name} int" for name in QUARTILES))
    stored = spark.read.schema("label_id int, lines bigint, years binary").parquet(*runs)
    merged = stored.groupBy("label_id").agg(F.sum("lines").alias("lines"), F.kll_merge_agg_bigint("years", SKETCH_SIZE).alias("years"))
    quartile = lambda share: F.kll_sketch_get_quantile_bigint("years", F.lit(share)).cast("int")
    return merged.select("label_id", "lines", *[quartile(share).alias(name) for name, share in QUARTILES.items()])


def label_year_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and year quartiles of each label, by way of a new store under the session's checkpoint folder."""
    store = work_folder(spark, "label-years")
    add_year_summaries(CatalogueTables(spark, data_dir).release_lines, store)
    return read_year_quantiles(spark, store)
