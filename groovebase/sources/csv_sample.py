"""The headerless CSV sample of releases: the 12 release fields plus a 13th (``extra``).

Fields are comma-separated; a field opening with a double quote runs to its
closing quote, two quotes inside standing for one. Tokenizing is one regular
expression evaluated in the JVM, so the sample is read in parallel like any
other table. Rows with an unclosed quote or more than 13 fields are set aside
instead of failing the read; empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovebase.operators.common import evaluate_once

CSV_COLUMNS = [
    "id",
    "release_id",
    "status",
    "title",
    "artist_id",
    "artist_name",
    "label_id",
    "format",
    "genre",
    "style",
    "country",
    "release_date",
    "extra",
]
CSV_INT_COLUMNS = {"id", "release_id", "artist_id", "label_id", "release_date"}
MAX_FIELDS = len(CSV_COLUMNS)

# Texts that the sample's missing-value rules read as null (pandas' default NA markers).
NULL_MARKERS = [
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

REASON_UNCLOSED_QUOTE = "unclosed_quote"
REASON_TOO_MANY_FIELDS = "too_many_fields"

# One field, preceded by its comma: a quoted part with whatever follows its closing quote, or anything up to the next
# comma. Possessive repeats never step back, so a field may be of any length.
_FIELD = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_QUOTED = r'\A"((?:[^"]++|"")*+)"([^,]*+)\z'


def _tokens(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def _unquote(token: Column) -> Column:
    inner = F.replace(F.regexp_extract(token, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(token.rlike(_QUOTED), F.concat(inner, F.regexp_extract(token, _QUOTED, 2))).otherwise(token)


def tokenize_csv_lines(lines: DataFrame) -> DataFrame:
    """Non-empty sample lines with their raw tokens and a rejection ``reason`` (null if readable)."""
    toks = lines.where(F.col("line") != "").select("path", "byte_pos", "line", _tokens(F.col("line")).alias("_tok"))
    unclosed = F.exists("_tok", lambda t: t.startswith('"') & ~t.rlike(_QUOTED))
    reason = F.when(unclosed, F.lit(REASON_UNCLOSED_QUOTE)).when(
        F.size("_tok") > MAX_FIELDS, F.lit(REASON_TOO_MANY_FIELDS)
    )
    # Tokenize once; a later filter on the reason must not repeat the regular expression.
    return evaluate_once(toks.withColumn("reason", reason))


def _values(lines: DataFrame) -> DataFrame:
    """Readable rows with unquoted text values (before null markers are applied)."""
    toks = tokenize_csv_lines(lines).where(F.col("reason").isNull())
    return toks.select(
        "path",
        "byte_pos",
        *[_unquote(F.get(F.col("_tok"), i)).alias(name) for i, name in enumerate(CSV_COLUMNS)],
    )


def _as_value(raw: Column, integer: bool) -> Column:
    missing = (raw == F.lit("")) | raw.isin(NULL_MARKERS)
    value = F.when(~missing, raw)
    if integer:
        return F.when(value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast("bigint"))
    return value


def parse_release_csv(lines: DataFrame) -> DataFrame:
    """Readable sample rows as typed columns; missing-value markers become null."""
    raw = _values(lines)
    return raw.select(
        "path",
        "byte_pos",
        *[_as_value(F.col(c), c in CSV_INT_COLUMNS).alias(c) for c in CSV_COLUMNS],
    )


def csv_rejected_lines(lines: DataFrame) -> DataFrame:
    """Sample lines that cannot be read into the 13-column schema, with the reason."""
    toks = tokenize_csv_lines(lines)
    return toks.where(F.col("reason").isNotNull()).select("path", "byte_pos", "line", "reason")


def csv_artist_name_markers(lines: DataFrame) -> DataFrame:
    """Readable rows whose artist name is a missing-value marker, with that text."""
    raw = _values(lines)
    return raw.where(F.col("artist_name").isin(NULL_MARKERS)).select(
        "path", "byte_pos", F.col("artist_name").alias("raw_name")
    )
