"""Writers for the catalogue's outputs.

Every writer needs a folder that doesn't exist yet and removes nothing;
``groovebase.runs`` names one for each run. ``check_output_path`` refuses an
output that equals, contains or lies inside an input location.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.functions.text import FIELD_SEP, TAB, pack_genres, text_or_null_marker
from groovebase.operators.report import REPORT_SCHEMA
from groovebase.sources.releases import GROUP_KEY


def _normalize(location: str, default: str = "file:///") -> tuple[str, str]:
    """File system and path of a location; what it leaves out comes from the ``default`` file system."""
    parsed, base = urlparse(location), urlparse(default)
    full = len(parsed.scheme) > 1
    scheme = parsed.scheme if full else base.scheme
    path = parsed.path if full else location
    if scheme == "file":
        return "file://", os.path.realpath(path)
    host = parsed.netloc if full else ""
    return f"{scheme}://{host or (base.netloc if scheme == base.scheme else '')}", posixpath.normpath(path)


def _default_file_system() -> str:
    spark = SparkSession.getActiveSession()
    return spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///") if spark else "file:///"


def check_output_path(output: str, inputs: Iterable[str]) -> None:
    """Raise ``ValueError`` when ``output`` equals, contains or lies inside any input.

    Locations are compared as the session's file systems see them, with links
    of local folders followed.
    """
    default = _default_file_system()
    out_root, out_path = _normalize(output, default)
    for item in inputs:
        if item is None:
            continue
        in_root, in_path = _normalize(item, default)
        if in_root != out_root:
            continue
        inside = out_path == in_path or out_path.startswith(in_path.rstrip("/") + "/")
        contains = in_path.startswith(out_path.rstrip("/") + "/")
        if inside or contains:
            raise ValueError(f"output {output!r} overlaps input {item!r}")


def rollup_text_lines(rollup: DataFrame) -> DataFrame:
    """The rollup as tab-separated text: label, artist, name, decade, count, genres joined by ';'.

    Values are written as they are (a tab inside a name is not escaped); nulls
    are written as ``\\N``, and so is a list without genres, as an empty text reads as one empty genre. Returns ``label_id, artist_id, decade, line``.
    """
    parts = [
        text_or_null_marker("label_id"),
        text_or_null_marker("artist_id"),
        text_or_null_marker("artist_name"),
        text_or_null_marker("decade"),
        text_or_null_marker("albums_count"),
        text_or_null_marker(F.when(F.size("genres") > 0, pack_genres("genres"))),
    ]
    return rollup.select(*GROUP_KEY, F.concat_ws(TAB, *parts).alias("line"))


def write_rollup_text(rollup: DataFrame, path: str) -> None:
    """Write the rollup as tab text, rows ordered by label, artist and decade within each file.

    The rollup leaves its aggregation hash-partitioned on the key, so the
    per-file sort needs no extra shuffle.
    """
    lines = rollup_text_lines(rollup).sortWithinPartitions(*GROUP_KEY)
    lines.select("line").write.text(path)


def write_label_text(labels: DataFrame, path: str) -> None:
    """Write ``label_id U+0001 label_name`` lines, null names as ``\\N``."""
    line = F.concat_ws(FIELD_SEP, text_or_null_marker("label_id"), text_or_null_marker("label_name"))
    labels.select(line.alias("value")).write.text(path)


def write_report_json(report: DataFrame, path: str) -> None:
    """Write the report as one JSON Lines file ordered by decade descending, releases ascending.

    Only the report (at most k rows per decade) goes to a single partition.
    Null fields are written as ``null`` rather than left out.
    """
    ordered = report.repartition(1).sortWithinPartitions(
        F.col("decade").desc_nulls_last(), F.col("releases_count").asc_nulls_first(), F.col("label_name")
    )
    ordered.write.option("ignoreNullFields", "false").json(path)


def read_report_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(path)


def forget_table(spark: SparkSession, name: str) -> None:
    """Drop the declaration of an external table, whose files stay; a table that owns its files is refused."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name!r} exists and is no external table")
        spark.sql(f"DROP TABLE {name}")


def register_json_table(spark: SparkSession, name: str, path: str) -> None:
    """Declare ``name`` as a JSON table over ``path``, in place of an older declaration."""
    forget_table(spark, name)
    spark.catalog.createTable(name, path=path, source="json", schema=REPORT_SCHEMA)
