"""Pairs of texts that differ by one or two single-character edits.

Two texts within two edits of each other share a text that is left after at most
two characters are taken out of each. Every text is therefore listed under all it
can become that way, and only texts listed together are compared. A long text
would have too many such entries. It is cut into three pieces instead, of which
two edits leave one whole: it is listed under its pieces, and looks for others
under all its stretches that could be such a piece.

A group of texts listed together is thus one of near texts; common words or
beginnings alone put no short texts side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groovebase.session import stored

MOST_EDITS = 2

LONG_TEXT = 32
"""Characters up to which a text is listed by deletions; at this length it has about 500 entries."""


def _without_one(texts: DataFrame, start: str) -> DataFrame:
    """``t, place, rest`` from ``t, text``: the text whole (at place 0) and without each one of its characters from ``start`` on.

    Of equal neighbours only the first is taken out, as each leaves the same rest.
    """
    places = F.expr(f"concat(array(0), if({start} <= length(text), sequence({start}, length(text)), array()))")
    cut = texts.select("t", "text", F.explode(places).alias("place")).where("place < 2 OR substring(text, place, 1) != substring(text, place - 1, 1)")
    return cut.select("t", "place", F.expr("if(place = 0, text, concat(substring(text, 1, place - 1), substring(text, place + 1)))").alias("rest"))


def _shared_rests(texts: DataFrame) -> DataFrame:
    """``t, key`` for every rest of a text ``t`` without up to two of its characters, if another text has the same."""
    once = _without_one(texts.select("t", F.col("t").alias("text")), "1")
    # The second character is taken from behind the first, so that each two go once.
    twice = _without_one(once.where("place > 0").withColumnsRenamed({"rest": "text", "place": "first"}).select("t", "text", "first"), "first")
    rests = once.where("place = 0").unionAll(twice).select("t", F.xxhash64("rest").alias("key"))
    group = Window.partitionBy("key")
    return rests.withColumn("shared", F.min("t").over(group) != F.max("t").over(group)).where("shared").select("t", "key").distinct()


def _pieces(text: str, length: str, shifts: str) -> str:
    """Hashes of the three pieces that texts of some ``length`` are cut into, read from ``text`` at places moved by ``shifts``."""
    start, end = f"{length} * p div 3", f"{length} * (p + 1) div 3"
    read = f"xxhash64({length}, p, substring({text}, {start} + 1 + s, {end} - ({start})))"
    return f"flatten(transform(sequence(0, 2), p -> transform(filter({shifts}, s -> {start} + s >= 0), s -> {read})))"


def close_pairs(texts: DataFrame, text: str) -> DataFrame:
    """``text_a, text_b, distance`` for all pairs of different texts at a distance of 1 or 2, the smaller text first.

    ``texts`` holds each text once. The distance counts insertions, deletions and
    replacements of single characters. No pair is missing. Null and empty texts
    take no part.
    """
    # Every text becomes hundreds of rows, so even few texts are spread over all tasks.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = texts.select(F.col(text).alias("t")).where("t != ''").repartition(parts, "t")
    # Most rests belong to one text alone. The others are few and written, as they are joined with themselves.
    listed = stored(_shared_rests(known.where(F.length("t") <= LONG_TEXT)), "shared-rests")
    # A pair with one long text belongs here, so texts just below the limit are listed both ways.
    long = known.where(F.length("t") > LONG_TEXT - MOST_EDITS)
    pieces = long.select("t", F.explode(F.expr(_pieces("t", "length(t)", "array(0)"))).alias("key"))
    shifts = f"sequence(-{MOST_EDITS}, {MOST_EDITS})"
    probes = F.expr(f"array_distinct(flatten(transform(sequence(0, {MOST_EDITS}), d -> {_pieces('t', '(length(t) - d)', shifts)})))")
    sought = long.select("t", F.explode(probes).alias("key"))

    def compared(left: DataFrame, right: DataFrame, ordered: bool) -> DataFrame:
        a, b = left.select("key", F.col("t").alias("a")), right.select("key", F.col("t").alias("b"))
        distance = F.levenshtein("a", "b", MOST_EDITS)
        pairs = a.join(b, "key").where((F.col("a") < F.col("b")) if ordered else (F.col("a") != F.col("b")))
        return pairs.select(F.least("a", "b").alias("text_a"), F.greatest("a", "b").alias("text_b"), distance.alias("distance")).where("distance > 0")

    return compared(listed, listed, ordered=True).unionAll(compared(sought, pieces, ordered=False)).distinct()
