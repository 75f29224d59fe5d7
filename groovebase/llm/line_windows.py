"""Line deduplication by overlapping windows of three lines.

Every run of three neighbouring lines is hashed, and a shorter text as a whole. A
run that occurs again, in the same or a later document, is covered there; covered
positions are merged and their lines removed. The first occurrence always stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.llm.words import lines, slices, windows, words


def line_runs(docs: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id, version, first, last, code, chars``: each run of ``size`` lines that hold a word, by line number.

    Blank lines between them don't break a run. All lines of a text with fewer
    make one run, which only equals other whole texts. ``version`` is a hash of the
    whole text, which tells rows apart that share an id.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                line, word = lines(part.column(1)), words(part.column(1))
                filled = np.flatnonzero(np.searchsorted(word.start, line.end) > np.searchsorted(word.start, line.start))
                rows = line.row[filled]
                number = filled - np.searchsorted(line.row, rows)
                length = np.concatenate([[0], np.cumsum((line.end - line.start)[filled])])
                widths = np.minimum(np.bincount(rows, minlength=part.num_rows), size)[rows]
                for width in range(1, size + 1):
                    own = np.flatnonzero(widths == width)
                    codes, at = windows(line.code[filled[own]], rows[own], width)
                    at = own[at]
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column(0).take(pa.array(rows[at])),
                            part.column(2).take(pa.array(rows[at])),
                            pa.array(number[at].astype(np.int32)),
                            pa.array(number[at + width - 1].astype(np.int32)),
                            pa.array(codes.view(np.int64)),
                            pa.array(length[at + width] - length[at]),
                        ],
                        names=["doc_id", "version", "first", "last", "code", "chars"],
                    )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version")).where(F.col("doc_id").isNotNull())
    return texts.mapInArrow(run, "doc_id long, version long, first int, last int, code long, chars long")


def repeated_runs(docs: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id, version, covered``: the line ranges of each text that repeat an earlier run, by document id, version and line."""
    runs = line_runs(docs, size)
    earliest = (
        runs.groupBy("code", "chars")
        .agg(F.min(F.struct("doc_id", "version", "first")).alias("earliest"), F.count(F.lit(1)).alias("times"))
        .where("times > 1")
        .select("code", "chars", "earliest")
    )
    later = runs.join(earliest, ["code", "chars"]).where(F.struct("doc_id", "version", "first") > F.col("earliest"))
    return later.groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "last")).alias("covered"))


def without_ranges(text: str, covered: list[dict[str, int]]) -> tuple[str, int]:
    """The text without the covered lines, and how many those are."""
    parts = text.split("\n")
    gone = np.zeros(len(parts) + 1, dtype=np.int64)
    for part in covered:
        gone[part["first"]] += 1
        gone[part["last"] + 1] -= 1
    gone = np.cumsum(gone) > 0
    return "\n".join(part for part, out in zip(parts, gone, strict=False) if not out), int(gone.sum())


def remove_repeated_lines(docs: DataFrame, size: int = 3, count: str = "n_removed_lines") -> DataFrame:
    """The rows of ``docs`` with repeated runs cut out of ``text``, and the number of removed lines as ``count``.

    Documents are ordered by ``doc_id``, different texts of one id by a hash. Rows
    that share id and text count as one document, and rows without an id are left alone. A text may end up empty. A
    column of ``docs`` named like ``count`` is replaced.
    """
    docs = docs.drop(count)
    key, version, covered = (
        next(n for n in (name + "_" * k for k in range(99)) if n not in docs.columns) for name in ("run_doc_id", "run_version", "covered")
    )
    marks = repeated_runs(docs, size).select(F.col("doc_id").alias(key), F.col("version").alias(version), F.col("covered").alias(covered))
    joined = docs.join(marks, (F.col("doc_id") == F.col(key)) & (F.xxhash64("text") == F.col(version)), "left").drop(key, version)
    schema = docs.schema.add(count, "long")

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                at, ranges = part.schema.get_field_index("text"), part.column(part.num_columns - 1)
                texts, removed = part.column(at).to_pylist(), np.zeros(part.num_rows, dtype=np.int64)
                for row in np.flatnonzero(np.asarray(ranges.is_valid())):
                    texts[row], removed[row] = without_ranges(texts[row], ranges[int(row)].as_py())
                columns = part.columns[:-1]
                columns[at] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], names=schema.names)

    return joined.mapInArrow(run, schema)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after line deduplication and the number of lines removed."""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
