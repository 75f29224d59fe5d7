"""Views of the current catalogue: counts with all subtotals, and a fair sample of its releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovebase.functions.text import FIELD_SEP, decade_truncated, split_exact
from groovebase.operators.ranking import top_k_per_group
from groovebase.plans.catalogue import RELEASE_CATALOGUE_SQL, current_releases
from groovebase.runs import new_run
from groovebase.session import stored, work_folder
from groovebase.sources.lines import CatalogueTables
from groovebase.sources.releases import accepted_releases

# Next to the label, the catalogue is counted by these. They are few: all their combinations fit in one task.
PARTS = ["country", "format", "decade"]
# Every choice of parts, as an order of the parts and how many of its first it takes. Neighbours with the same order
# share one sort, and none is followed by a part of itself, as Spark would then swap the two and sort more often.
CHOICES = [
    *[(["country", "format", "decade"], size) for size in (0, 1, 2, 3)],
    *[(["decade", "country", "format"], size) for size in (1, 2)],
    *[(["format", "decade", "country"], size) for size in (1, 2)],
]


def _part_subtotals(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Releases and artists by ``keys`` and every choice of ``PARTS``; parts outside the choice are null.

    ``counts`` has one row for each value of ``keys``, all parts and artist. In
    each choice an artist counts on the first of its rows with the same values,
    so artists are added up like releases and their ids are not kept for every choice.

    Rows multiply after each shuffle. Spark joins partitions by their size before
    that, so their number is given, which it keeps.
    """
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = counts.repartition(partitions, *keys, "artist_id")
    for number, (order, size) in enumerate(CHOICES):
        same = Window.partitionBy(*keys, "artist_id", *order[:size]).orderBy(*order[size:])
        first = F.row_number().over(same) == 1 if size < len(PARTS) else F.lit(True)
        counts = counts.withColumn(f"artists_{number}", first.cast("long"))
    totals = counts.groupBy(*keys, *PARTS).agg(
        F.sum("releases").alias("releases"), *[F.sum(f"artists_{number}").alias(f"artists_{number}") for number in range(len(CHOICES))]
    )
    if keys:
        totals = totals.repartition(partitions, *keys)
    choices = [
        F.struct(
            F.lit(number).alias("choice"),
            *[F.when(F.lit(part in order[:size]), F.col(part)).alias(part) for part in PARTS],
            F.col(f"artists_{number}").alias("artists"),
        )
        for number, (order, size) in enumerate(CHOICES)
    ]
    chosen = totals.select(*keys, "releases", F.inline(F.array(*choices)))
    return chosen.groupBy(*keys, "choice", *PARTS).agg(F.sum("releases").alias("releases"), F.sum("artists").alias("artists")).drop("choice")


def catalogue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases and artists for every combination of label, country, format and decade, and of any choice of them.

    Releases are first counted by all dimensions and artist. The subtotals with
    a label and those without are built apart: a large label is divided by
    artist, and a large artist has few rows once its labels are added up.
    """
    releases = current_releases(CatalogueTables(spark, data_dir).release_lines).withColumn("decade", decade_truncated("year"))
    by_label = releases.groupBy("label_id", *PARTS, "artist_id").agg(F.count(F.lit(1)).alias("releases"))
    by_artist = by_label.groupBy(*PARTS, "artist_id").agg(F.sum("releases").alias("releases"))
    all_labels = _part_subtotals(by_artist, []).withColumn("label_id", F.lit(None).cast("int"))
    columns = ["label_id", *PARTS, "releases", "artists"]
    return _part_subtotals(by_label, ["label_id"]).select(*columns).union(all_labels.select(*columns))


CATALOGUE_SUBTOTALS_SQL = f"""
SELECT label_id, country, format, decade, count(*) AS releases, count(DISTINCT artist_id) AS artists
FROM (SELECT *, CAST(year - year % 10 AS INTEGER) AS decade FROM ({RELEASE_CATALOGUE_SQL}))
GROUP BY CUBE (label_id, country, format, decade)"""


def draw_releases(releases: DataFrame, groups: list[str], k: int) -> DataFrame:
    """``id``, the ``groups`` columns and ``releases``: ``k`` releases of each group, or all, with the size of the group.

    The releases with the smallest hashes of their ids are drawn. Nothing but the
    id decides, and the smallest of some parts are the smallest of the whole, so
    the sample is the same however the rows are divided.
    """
    drawn = top_k_per_group(releases.select("id", *groups), groups, [F.xxhash64("id"), F.col("id")], k)
    sizes = releases.groupBy(*groups).agg(F.count(F.lit(1)).alias("releases"))
    return drawn.join(sizes, groups).select("id", *groups, "releases")


def _csv_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\r]'), quoted).otherwise(text)


def write_release_csv(lines: DataFrame, releases: DataFrame, folder: str) -> None:
    """Write the accepted lines of some ``releases`` (by ``id``) as CSV text to a new folder.

    No header; the twelve fields as they were delivered, and an empty thirteenth,
    as in the CSV sample.
    """
    accepted = accepted_releases(lines, keep=("core",), positions=False).select("id", "core")
    chosen = accepted.join(releases.select("id"), "id", "left_semi")
    fields = F.transform(split_exact("core", FIELD_SEP), _csv_field)
    chosen.select(F.concat(F.array_join(fields, ","), F.lit(",")).alias("value")).write.text(folder)


def release_sample(spark: SparkSession, data_dir: str, csv_dir: str | None = None, k: int = 3) -> DataFrame:
    """Draw ``k`` releases of each label and decade and write their lines as CSV.

    The text goes to a new run below ``csv_dir``, by default a new folder under the
    session's checkpoint folder. ``releases / k`` is a drawn release's weight where
    the group has more than ``k``.
    """
    lines = CatalogueTables(spark, data_dir).release_lines
    releases = current_releases(lines).select("id", "label_id", decade_truncated("year").alias("decade"))
    sample = stored(draw_releases(releases, ["label_id", "decade"], k), "release-sample")
    write_release_csv(lines, sample, new_run(csv_dir or work_folder(spark, "release-sample-csv")))
    return sample
