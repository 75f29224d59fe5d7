"""Stored rollup text: tab-separated ``label_id, artist_id, artist_name, decade,
albums_count, genres_list`` lines written by earlier runs.

Read the way a declared text table reads them: a final ``\\r`` is dropped, the
line is split on tab, fields 0-5 are taken by position (a tab inside a name
shifts the later fields), further fields are ignored, a missing field or one
that is exactly ``\\N`` is null, and an integer field that is not an optional
sign and ASCII digits within signed 32 bits is null. Empty strings stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovebase.functions.text import TEXT_NULL, TAB, cut_final_cr, null_if_marker, split_exact, strict_int
from groovebase.operators.common import evaluate_once

ROLLUP_TEXT_FIELDS = ["label_id", "artist_id", "artist_name", "decade", "albums_count", "genres_list"]
ROLLUP_INT_FIELDS = {"label_id", "artist_id", "decade", "albums_count"}

REASON_FIELD_COUNT = "field_count"
REASON_BAD_INTEGER = "bad_integer"
REASON_NULL_VALUE = "null_value"


def _rollup_fields():
    return split_exact(cut_final_cr("line"), TAB)


def parse_rollup_lines(lines: DataFrame) -> DataFrame:
    """Every stored rollup line as typed columns plus ``path`` and ``byte_pos``; no row dropped."""
    fields = lines.select("path", "byte_pos", _rollup_fields().alias("_f"))
    cols = []
    for pos, name in enumerate(ROLLUP_TEXT_FIELDS):
        raw = null_if_marker(F.get("_f", pos))
        cols.append((strict_int(raw, unicode_digits=False) if name in ROLLUP_INT_FIELDS else raw).alias(name))
    # Split once; filters on the typed columns must not repeat the split.
    return evaluate_once(fields.select("path", "byte_pos", *cols))


def stored_rollup_bad_lines(lines: DataFrame) -> DataFrame:
    """Stored lines that do not read as one complete typed row, with the first reason found."""
    f = F.col("_f")
    ints_ok = None
    for pos in (0, 1, 3, 4):
        ok = strict_int(F.get(f, pos), unicode_digits=False).isNotNull()
        ints_ok = ok if ints_ok is None else ints_ok & ok
    has_null = (F.get(f, 2) == F.lit(TEXT_NULL)) | (F.get(f, 5) == F.lit(TEXT_NULL))
    reason = (
        F.when(F.size(f) != len(ROLLUP_TEXT_FIELDS), F.lit(REASON_FIELD_COUNT))
        .when(~ints_ok, F.lit(REASON_BAD_INTEGER))
        .when(has_null, F.lit(REASON_NULL_VALUE))
    )
    with_reason = lines.select("path", "byte_pos", "line", _rollup_fields().alias("_f")).withColumn("reason", reason)
    return with_reason.where(F.col("reason").isNotNull()).select("path", "byte_pos", "line", "reason")
