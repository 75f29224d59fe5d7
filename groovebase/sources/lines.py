"""Readers for raw line data.

The catalogue arrives as text files. A *line table* holds those files one row
per physical line: ``path`` (relative file path), ``byte_pos`` (offset of the
line's first byte) and ``line`` (the text without its final ``\\n``); release
files also carry ``arrived``, the file's landing time. Jobs accept either a
line table stored as Parquet or a folder of the text files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groovebase.runs import latest_run

LINE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("byte_pos", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


RELEASE_LINE_TABLE_SCHEMA = T.StructType([*LINE_TABLE_SCHEMA.fields[:2], T.StructField("arrived", T.TimestampType()), LINE_TABLE_SCHEMA.fields[2]])


def read_line_table(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet line table read with a fixed schema (``path, byte_pos, line`` unless given).

    The schema is never inferred; columns the schema does not name are not read.
    """
    return spark.read.schema(schema or LINE_TABLE_SCHEMA).parquet(location)


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every text file below ``folder`` as line-table rows; of a job's output folder, those of the newest complete run.

    Lines are split on ``\\n`` only, so a Windows ``\\r`` stays at the end of
    the line for the parsers to cut. The text source does not report line
    offsets, so ``byte_pos`` is null. ``line_order`` orders the lines of a file
    as they stand in it: the start offset of the file split a line was read
    from, then the line's place in the read (increasing within a task), so
    jobs that need "first in file order" can order by ``(path, line_order)``.
    """
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(latest_run(spark, folder))
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.lit(None).cast("long").alias("byte_pos"),
            F.col("value").alias("line"),
            F.struct(
                F.col("_metadata.file_block_start").alias("split_start"),
                F.monotonically_increasing_id().alias("read_seq"),
            ).alias("line_order"),
        )
    )


def read_lines(spark: SparkSession, location: str, fmt: str = "auto", schema: T.StructType | None = None) -> DataFrame:
    """Read a line table (``fmt="lines"``) or a text folder (``fmt="text"``).

    ``auto`` picks the line table for a ``.parquet`` location.
    """
    if fmt == "auto":
        fmt = "lines" if location.rstrip("/").endswith(".parquet") else "text"
    if fmt == "lines":
        return read_line_table(spark, location, schema)
    if fmt == "text":
        return read_text_folder(spark, location)
    raise ValueError(f"unknown line format {fmt!r}")


class CatalogueTables:
    """The catalogue's four raw line tables stored as ``<name>.parquet`` in one folder."""

    RELEASES = "release_lines"
    LABELS = "label_lines"
    ROLLUPS = "rollup_lines"
    CSV_SAMPLE = "release_csv"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        schema = RELEASE_LINE_TABLE_SCHEMA if name == self.RELEASES else LINE_TABLE_SCHEMA
        return read_line_table(self.spark, self.location(name), schema)

    @property
    def release_lines(self) -> DataFrame:
        return self.table(self.RELEASES)

    @property
    def label_lines(self) -> DataFrame:
        return self.table(self.LABELS)

    @property
    def rollup_lines(self) -> DataFrame:
        return self.table(self.ROLLUPS)

    @property
    def release_csv(self) -> DataFrame:
        return self.table(self.CSV_SAMPLE)
