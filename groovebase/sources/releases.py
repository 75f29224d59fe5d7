"""Release text: twelve U+0001-separated fields per line, no quoting.

A line is *accepted* when, after one final carriage return and all trailing
separators are cut, it splits into exactly 12 fields and the artist id, label
id and year are strict signed 32-bit integers (Unicode decimal digits allowed).
Every other line is *rejected* with reason ``field_count`` (wrong number of
fields: empty, truncated, a filled 13th field) or ``bad_integer`` (padding,
fractions, dates, overflow, words, header lines). Accepted plus rejected lines
are always the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groovebase.functions.text import (
    FIELD_SEP,
    cut_final_cr,
    cut_trailing,
    decade_floored,
    decade_truncated,
    split_exact,
    strict_int,
    trim_genre,
)
from groovebase.operators.common import evaluate_once

RELEASE_FIELDS = [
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
]
INT_FIELDS_ORDERED = ["artist_id", "label_id", "release_date"]
INT_FIELDS = set(INT_FIELDS_ORDERED)
FIELD_COUNT = len(RELEASE_FIELDS)

REASON_FIELD_COUNT = "field_count"
REASON_BAD_INTEGER = "bad_integer"

# The fields that the rollup reads.
ROLLUP_FIELDS = ("artist_id", "artist_name", "label_id", "genre", "release_date")
# The rollup's group key: label, artist and decade.
GROUP_KEY = ["label_id", "artist_id", "decade"]


def release_core(line: str = "line"):
    """The line with a final ``\\r`` and trailing separators cut; the text that is split."""
    return cut_trailing(cut_final_cr(line), FIELD_SEP)


def classify_release_lines(lines: DataFrame, carry: tuple[str, ...] = ("path", "byte_pos")) -> DataFrame:
    """Typed fields and a ``reason`` (null for accepted lines) for raw release lines.

    Returns the ``carry`` input columns, the 12 named fields and ``reason``.
    String fields are copied exactly; an empty field is an empty string. The
    split and integer checks run once per line (see ``evaluate_once``), and
    only the carried columns are read from the source.
    """
    base = lines.select(*carry, split_exact(release_core(), FIELD_SEP).alias("_fields"))
    ints = [strict_int(F.get(F.col("_fields"), RELEASE_FIELDS.index(n))).alias(n) for n in INT_FIELDS_ORDERED]
    typed = base.select("*", *ints)
    ints_ok = F.col("artist_id").isNotNull() & F.col("label_id").isNotNull() & F.col("release_date").isNotNull()
    reason = F.when(F.size("_fields") != FIELD_COUNT, F.lit(REASON_FIELD_COUNT)).when(
        ~ints_ok, F.lit(REASON_BAD_INTEGER)
    )
    staged = evaluate_once(typed.select("*", reason.alias("reason")))
    fields = [
        F.col(name) if name in INT_FIELDS else F.get(F.col("_fields"), pos).alias(name)
        for pos, name in enumerate(RELEASE_FIELDS)
    ]
    return staged.select(*carry, *fields, "reason")


def parse_release_lines(lines: DataFrame) -> DataFrame:
    """Accepted release lines as typed rows: path, byte_pos and the 12 fields."""
    parsed = classify_release_lines(lines)
    return parsed.where(F.col("reason").isNull()).select("path", "byte_pos", *RELEASE_FIELDS)


def reject_release_lines(lines: DataFrame) -> DataFrame:
    """Rejected release lines with the reason they failed; the text is copied unchanged."""
    parsed = classify_release_lines(lines, carry=("path", "byte_pos", "line"))
    return parsed.where(F.col("reason").isNotNull()).select("path", "byte_pos", "line", "reason")


def accepted_releases(lines: DataFrame, keep: tuple[str, ...] = (), positions: bool = True) -> DataFrame:
    """Accepted lines with the columns most jobs group on.

    ``decade`` truncates toward zero, ``decade_floored`` floors (in 64 bits), ``genre`` is
    trimmed of characters up to U+0020 and ``raw_genre`` is untouched. Extra
    input columns named in ``keep`` (such as ``line`` or ``arrived``) are carried;
    ``core`` in ``keep`` adds the line text that was split (final ``\\r`` and
    trailing separators cut). With ``positions=False`` the line's ``path`` and
    ``byte_pos`` are neither read nor returned, for jobs that do not need them.
    """
    extra = tuple(k for k in keep if k != "core")
    place = ("path", "byte_pos") if positions else ()
    carry = (*place, *extra, *(("line",) if "core" in keep and "line" not in extra else ()))
    parsed = classify_release_lines(lines, carry=carry).where(F.col("reason").isNull())
    core = (release_core().alias("core"),) if "core" in keep else ()
    return grouping_columns(parsed, (*place, *extra), core)


def grouping_columns(parsed: DataFrame, carry: tuple = (), extra_cols: tuple = ()) -> DataFrame:
    """From typed accepted rows: ids, names, trimmed and raw genre, year and both decades."""
    return parsed.select(
        *carry,
        "id",
        "artist_id",
        "artist_name",
        "label_id",
        trim_genre("genre").alias("genre"),
        F.col("genre").alias("raw_genre"),
        "release_date",
        decade_truncated("release_date").alias("decade"),
        decade_floored("release_date").alias("decade_floored"),
        *extra_cols,
    )


VALIDATED_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("byte_pos", T.LongType()), T.StructField("line", T.StringType())]
    + [T.StructField(n, T.IntegerType() if n in INT_FIELDS else T.StringType()) for n in RELEASE_FIELDS]
    + [T.StructField("reason", T.StringType()), T.StructField("validation", T.StringType())]
)


def write_validated_lines(lines: DataFrame, folder: str, keep: tuple[str, ...] = ("path", "byte_pos", *RELEASE_FIELDS)) -> None:
    """Parse the release lines once and write them to a new folder, partitioned by ``validation``.

    ``validation=rejected`` holds the quarantine (path, byte_pos, the line as it
    was, reason); ``validation=accepted`` holds the ``keep`` columns of accepted lines
    (the line text is not repeated there, and columns left out read as null). Later steps read the partition and
    the columns they need instead of parsing the text again.
    """
    classified = classify_release_lines(lines, carry=("path", "byte_pos", "line"))
    rejected = F.col("reason").isNotNull()
    out = classified.select(
        *[F.when(rejected | F.lit(n in keep), F.col(n)).alias(n) for n in ("path", "byte_pos")],
        F.when(rejected, F.col("line")).alias("line"),
        *[F.when(~rejected, F.col(n)).alias(n) for n in RELEASE_FIELDS if n in keep],
        "reason",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted")).alias("validation"),
    )
    out.write.partitionBy("validation").parquet(folder)


def read_validated(spark, folders: str | list[str], validation: str, base: str | None = None) -> DataFrame:
    """The ``accepted`` or ``rejected`` partition of lines written by ``write_validated_lines``.

    Several folders need ``base``, the folder that holds them all.
    """
    reader = spark.read.schema(VALIDATED_SCHEMA)
    table = (reader.option("basePath", base) if base else reader).parquet(*([folders] if isinstance(folders, str) else folders))
    return table.where(F.col("validation") == validation).drop("validation")
