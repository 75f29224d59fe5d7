"""The whole release-report workflow as one Spark application.

Release files and label files go in; the cleaned label dimension, optionally
the artist-decade rollup as tab text, and the top-labels report as one ordered
JSON Lines file come out. The steps are one lazy plan per output:

1. read and validate release lines, roll them up per label, artist and decade;
   with a validated-lines folder the text is parsed once into it (rejected
   lines with their reason form the quarantine partition) and the rollup
   reads the accepted partition;
2. clean the label dimension and write it to its own folder;
3. optionally write the rollup (rows ordered by key within each file);
4. rank labels per decade from the rollup and write the report;
5. declare the report folder as the table ``json_output``.

Each run writes to new folders below the output folders (see
``groovebase.runs``), so a rerun, also after a failed or stopped run, starts
clean, and readers take its files instead of the earlier ones. Nothing is
removed, and an output folder that equals, contains or lies inside an input or
another output is refused before anything is written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovebase.functions.text import genre_tokens
from groovebase.operators.audit import audit_groups, csv_audit_rows
from groovebase.operators.labels import dedupe_labels
from groovebase.operators.report import REPORT_SCHEMA, top_labels, top_labels_from_rows
from groovebase.operators.rollup import ROLLUP_COLUMNS, rollup_artist_decades
from groovebase.plans.audits import DEFAULT_ARTIST
from groovebase.runs import new_run
from groovebase.session import stored, work_folder
from groovebase.sinks.text import (
    check_output_path,
    read_report_json,
    register_json_table,
    write_label_text,
    write_report_json,
    write_rollup_text,
)
from groovebase.sources.csv_sample import csv_rejected_lines, parse_release_csv
from groovebase.sources.labels import parse_label_lines
from groovebase.sources.lines import RELEASE_LINE_TABLE_SCHEMA, CatalogueTables, read_lines, read_text_folder
from groovebase.sources.releases import GROUP_KEY, ROLLUP_FIELDS, accepted_releases, grouping_columns, read_validated, write_validated_lines
from groovebase.sources.rollups import parse_rollup_lines

REPORT_TABLE = "json_output"


def run_release_report(
    spark: SparkSession,
    release_input: str,
    label_input: str,
    report_dir: str,
    labels_dir: str,
    rollup_dir: str | None = None,
    input_format: str = "auto",
    table_name: str = REPORT_TABLE,
    validated_dir: str | None = None,
) -> DataFrame:
    """Run the workflow and return the report rows as written.

    ``input_format`` is ``"text"`` for folders of raw text files, ``"lines"``
    for Parquet line tables, or ``"auto"``.
    """
    inputs = [release_input, label_input]
    outputs = [output for output in (report_dir, labels_dir, rollup_dir, validated_dir) if output is not None]
    for number, output in enumerate(outputs):
        check_output_path(output, [*inputs, *outputs[:number]])

    release_lines = read_lines(spark, release_input, input_format, RELEASE_LINE_TABLE_SCHEMA)
    if validated_dir is not None:
        validated = new_run(validated_dir)
        write_validated_lines(release_lines, validated, keep=ROLLUP_FIELDS)
        accepted = grouping_columns(read_validated(spark, validated, "accepted"))
    else:
        accepted = accepted_releases(release_lines, positions=False)
    labels = dedupe_labels(parse_label_lines(read_lines(spark, label_input, input_format)))
    write_label_text(labels, new_run(labels_dir))

    rollup = rollup_artist_decades(accepted).select(*ROLLUP_COLUMNS)
    if rollup_dir is not None:
        # The rollup feeds two writes; keep it rather than parse the releases twice.
        # Lost blocks are recomputed from the lineage.
        rollup = rollup.persist(StorageLevel.MEMORY_AND_DISK)
        write_rollup_text(rollup, new_run(rollup_dir))
    report = new_run(report_dir)
    try:
        write_report_json(top_labels(rollup, labels), report)
    finally:
        if rollup_dir is not None:
            rollup.unpersist()
    register_json_table(spark, table_name, report)
    return read_report_json(spark, report)


# A written rollup line. Nothing in it is escaped, so a name may hold tabs: the first two integers after it end it.
_ROLLUP_LINE = r"(?s)\A(-?\d+)\t(-?\d+)\t.*?\t(-?\d+)\t(\d+)\t"


def _numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a folder of text files: ``file, line_no, line``.

    A file is read in splits, and the lines of each are already in order. So only
    the splits are sorted, to find how many lines stand before each of them. The
    lines are stored first, as a second read of the files might split them otherwise.
    """
    lines = stored(read_text_folder(spark, folder).select("path", "line_order.*", "line"), "numbered-lines")
    splits = lines.groupBy("path", "split_start").agg(F.min("read_seq").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    # Stored as well, so that Spark knows how small this table is when it plans the join.
    starts = stored(splits.select("path", "split_start", (before - F.col("first") + 1).alias("shift")), "split-starts")
    return lines.join(starts, ["path", "split_start"]).select(
        F.col("path").alias("file"), (F.col("read_seq") + F.col("shift")).alias("line_no"), "line"
    )


def write_rollup_folder(spark: SparkSession, release_input: str, rollup_dir: str, input_format: str = "text") -> None:
    """Roll up a folder of release text files into a folder of tab text, ordered by label, artist and decade within each file."""
    check_output_path(rollup_dir, [release_input])
    lines = read_lines(spark, release_input, input_format, RELEASE_LINE_TABLE_SCHEMA)
    write_rollup_text(rollup_artist_decades(accepted_releases(lines, positions=False)).select(*ROLLUP_COLUMNS), new_run(rollup_dir))


def run_rollup_job(spark: SparkSession, release_input: str, rollup_dir: str, input_format: str = "text") -> DataFrame:
    """``write_rollup_folder``, then the written lines, read back, with their file, number and key."""
    write_rollup_folder(spark, release_input, rollup_dir, input_format)
    values = [("label_id", "int"), ("artist_id", "int"), ("decade", "int"), ("albums_count", "long")]
    return _numbered_lines(spark, rollup_dir).select(
        "file", "line_no", "line",
        *[F.regexp_extract("line", _ROLLUP_LINE, at).cast(kind).alias(name) for at, (name, kind) in enumerate(values, 1)],
    )


def run_report_job(
    spark: SparkSession, rollup_input: str, label_input: str, report_dir: str, input_format: str = "text", table_name: str = REPORT_TABLE
) -> DataFrame:
    """Build the top-labels report from stored rollup text and label text, as one ordered JSON Lines file and a table.

    Returns the file's lines, read back, with their number. The table lasts as
    long as the session's catalog; enable Hive support to keep it.
    """
    check_output_path(report_dir, [rollup_input, label_input])
    stored = (
        parse_rollup_lines(read_lines(spark, rollup_input, input_format))
        .where(F.col("label_id").isNotNull() & F.col("decade").isNotNull())
        .select("label_id", "artist_id", "decade", F.col("albums_count").cast("long").alias("albums_count"), genre_tokens("genres_list").alias("_tokens"))
    )
    labels = dedupe_labels(parse_label_lines(read_lines(spark, label_input, input_format)))
    report = new_run(report_dir)
    write_report_json(top_labels_from_rows(stored, labels), report)
    register_json_table(spark, table_name, report)
    place = F.row_number().over(Window.partitionBy("path").orderBy("line_order")).cast("long")
    written = read_text_folder(spark, report).select(place.alias("line_no"), F.from_json("line", REPORT_SCHEMA).alias("row"))
    return written.select("line_no", "row.*")


def run_csv_audit(
    spark: SparkSession, csv_input: str, groups_dir: str, rejects_dir: str, name: str = DEFAULT_ARTIST, input_format: str = "text"
) -> DataFrame:
    """Audit a folder of CSV release files, each for itself.

    Writes every group (distinct ids, first name, genres) to ``groups_dir`` and
    the lines that can't be read to ``rejects_dir``. Returns one row per file:
    its groups, the largest number of records and how many groups have it, and
    the groups and records under the artist ``name``.
    """
    for output, others in ((groups_dir, [csv_input]), (rejects_dir, [csv_input, groups_dir])):
        check_output_path(output, others)
    lines = read_lines(spark, csv_input, input_format)
    if "line_order" in lines.columns:
        lines = lines.select("path", F.col("line_order").alias("byte_pos"), "line")
    csv_rejected_lines(lines).select("path", "line", "reason").write.parquet(new_run(rejects_dir))
    groups = audit_groups(csv_audit_rows(parse_release_csv(lines)), ["path", *GROUP_KEY])
    written = new_run(groups_dir)
    groups.write.parquet(written)

    named = F.col("artist_name") == name
    sizes = spark.read.schema(groups.schema).parquet(written).groupBy("path", "num_records").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(named).alias("named")
    )
    files = sizes.groupBy("path").agg(
        F.sum("n").alias("groups"),
        F.max(F.struct("num_records", "n")).alias("top"),
        F.sum("named").alias("name_groups"),
        F.sum(F.col("named") * F.col("num_records")).alias("name_releases"),
    )
    count = lambda value, title: F.coalesce(value, F.lit(0)).alias(title)
    return lines.select("path").distinct().join(files, "path", "left").select(
        "path",
        count(F.col("groups"), "groups"),
        F.col("top.num_records").alias("max_records"),
        count(F.col("top.n"), "busiest_groups"),
        count(F.col("name_groups"), "name_groups"),
        count(F.col("name_releases"), "name_releases"),
    )


def release_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workflow over the line tables in ``data_dir``, writing under the session's checkpoint folder."""
    tables = CatalogueTables(spark, data_dir)
    out = work_folder(spark, "release-report")
    return run_release_report(
        spark,
        tables.location(CatalogueTables.RELEASES),
        tables.location(CatalogueTables.LABELS),
        report_dir=f"{out}/report",
        labels_dir=f"{out}/labels",
        rollup_dir=f"{out}/rollup",
        input_format="lines",
        validated_dir=f"{out}/validated",
    )
