"""The artist-decade rollup and its merge.

The rollup counts accepted release lines and collects their distinct trimmed
genres per (label, artist, decade). Spark runs it as a partial aggregation in
every scan task followed by one shuffle on the group key, so a hot label or
artist is combined map-side before it moves, and a group's genre set is bounded
by the genre vocabulary, never by its row count.

Stored rollups (earlier runs, several reducers) are merged by summing counts
and uniting genre tokens. The merge is associative: merging any split of the
inputs and then merging the results gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovebase.functions.text import genre_tokens
from groovebase.sources.releases import GROUP_KEY

ROLLUP_COLUMNS = [*GROUP_KEY, "artist_name", "albums_count", "genres"]


def rollup_artist_decades(accepted: DataFrame, count_col: str | None = None, within: tuple[str, ...] = ()) -> DataFrame:
    """Per (label_id, artist_id, decade): line count, sorted distinct genres, one name.

    ``accepted`` needs ``label_id, artist_id, decade, artist_name, genre``. The
    name kept is the smallest, one valid choice among the group's spellings.
    With ``count_col``, a column that only copies of a line share, copies count
    once. Columns named in ``within`` join the group key.
    """
    if count_col:
        # Copies have the same name and genre, so they can go as plain values, before any set is built.
        accepted = accepted.select(*within, *GROUP_KEY, "artist_name", "genre", count_col).distinct()
    count = F.count(count_col or F.lit(1))
    return accepted.groupBy(*within, *GROUP_KEY).agg(
        F.min("artist_name").alias("artist_name"),
        count.cast("long").alias("albums_count"),
        F.sort_array(F.collect_set("genre")).alias("genres"),
    )


def rollup_parts(accepted: DataFrame) -> DataFrame:
    """The rollup in parts, for ``merge_rollups``: a row for each name and genre of a group.

    Counting changes only numbers, so Spark keeps the groups in a hash table;
    gathering genres sorts the rows before and after the shuffle. This is the faster
    form for results that are merged with others anyway.
    """
    counts = accepted.groupBy(*GROUP_KEY, "artist_name", "genre").agg(F.count(F.lit(1)).alias("albums_count"))
    return counts.withColumn("genres", F.array("genre")).select(*ROLLUP_COLUMNS)


def _merge_exploded(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate rows exploded to one per genre token.

    Each input row was exploded with ``posexplode_outer``, so its count sits on
    the row with ``_pos`` 0 (or null for a row with no tokens) and is summed
    once. Tokens go into a set, so memory per group follows the vocabulary.
    """
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return rows.groupBy(*keys).agg(
        F.min("artist_name").alias("artist_name"),
        F.sum(F.when(first, F.col("albums_count"))).cast("long").alias("albums_count"),
        F.sort_array(F.collect_set("_token")).alias("genres"),
    )


def explode_tokens(df: DataFrame, tokens) -> DataFrame:
    """One row per token of ``tokens`` (an array column), with its position; a null array gives one row."""
    return df.select("*", F.posexplode_outer(tokens).alias("_pos", "_token"))


def merge_stored_rollups(parsed: DataFrame) -> DataFrame:
    """Merge parsed stored rollup lines into one row per key.

    Lines with a null label, artist or decade are left out. ``albums_count``
    sums the non-null counts (null if all are null); ``genres`` are the sorted
    distinct ';'-tokens of the non-null lists (empty if all are null).
    """
    keyed = parsed.where(F.col("label_id").isNotNull() & F.col("artist_id").isNotNull() & F.col("decade").isNotNull())
    rows = keyed.select(*GROUP_KEY, "artist_name", F.col("albums_count").cast("long").alias("albums_count"), "genres_list")
    exploded = explode_tokens(rows, genre_tokens("genres_list"))
    return _merge_exploded(exploded, GROUP_KEY).select(*ROLLUP_COLUMNS)


def merge_rollups(*rollups: DataFrame) -> DataFrame:
    """Merge rollups that already have the rollup columns (genres as arrays)."""
    union = rollups[0].select(*ROLLUP_COLUMNS)
    for other in rollups[1:]:
        union = union.unionByName(other.select(*ROLLUP_COLUMNS))
    exploded = explode_tokens(union, F.col("genres")).drop("genres")
    return _merge_exploded(exploded, GROUP_KEY).select(*ROLLUP_COLUMNS)


def upsert_rollup(stored_parsed: DataFrame, accepted_new: DataFrame) -> DataFrame:
    """Add newly accepted release lines to a stored rollup.

    Existing keys get their counts raised and genres united, new keys are
    inserted, untouched keys are kept. Stored genre lists are split on ';';
    new genres are kept whole, as the rollup keeps them.
    """
    stored = stored_parsed.where(
        F.col("label_id").isNotNull() & F.col("artist_id").isNotNull() & F.col("decade").isNotNull()
    ).select(*GROUP_KEY, "artist_name", F.col("albums_count").cast("long").alias("albums_count"), genre_tokens("genres_list").alias("_tokens"))
    new = accepted_new.select(*GROUP_KEY, "artist_name", F.lit(1).cast("long").alias("albums_count"), F.array("genre").alias("_tokens"))
    exploded = explode_tokens(stored.unionByName(new), F.col("_tokens")).drop("_tokens")
    return _merge_exploded(exploded, GROUP_KEY).select(*ROLLUP_COLUMNS)
