"""The label dimension: ``label_id U+0001 label_name`` per line, read like a text table.

A final ``\\r`` is dropped and the line split on U+0001. ``label_id`` is field 0
when it is an optional sign and ASCII digits within signed 32 bits, else null
(words, empty, ``\\N``, padded or fractional ids). ``label_name`` is field 1,
null when the field is missing or exactly ``\\N``; an empty name stays empty and
quotes are ordinary characters. Fields after the second are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovebase.functions.text import FIELD_SEP, cut_final_cr, null_if_marker, split_exact, strict_int


def _label_fields():
    return split_exact(cut_final_cr("line"), FIELD_SEP)


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Every label line as ``path, byte_pos, label_id, label_name``; no row dropped."""
    fields = lines.select("path", "byte_pos", _label_fields().alias("_f"))
    return fields.select(
        "path",
        "byte_pos",
        strict_int(F.get("_f", 0), unicode_digits=False).alias("label_id"),
        null_if_marker(F.get("_f", 1)).alias("label_name"),
    )


def dropped_label_lines(lines: DataFrame) -> DataFrame:
    """Label lines whose id cannot be read; deduplication leaves them out."""
    first = F.get(_label_fields(), 0)
    return lines.where(strict_int(first, unicode_digits=False).isNull()).select("path", "byte_pos", "line")
