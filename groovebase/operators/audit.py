"""The audit rollup: a second, independent computation of the artist-decade rollup.

Where the rollup counts lines, the audit counts distinct release ids; where the
rollup truncates the decade, the audit floors it; genres are kept untrimmed in
order of first appearance, and the group's name is the one on its first line
in file order (path, then byte position).

"First in file order" is computed with order-aware aggregates: ``min_by`` for
the name and, for genres, the first position of each (group, genre) followed by
a sort of that small list. Both combine map-side, so a hot group never lands in
one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovebase.session import stored


def audit_groups(
    rows: DataFrame,
    keys: Sequence[str],
    id_col: str = "id",
    name_col: str = "artist_name",
    genre_col: str = "genre",
    order_cols: Sequence[str] = ("path", "byte_pos"),
) -> DataFrame:
    """Per group: first name, distinct non-null ids, distinct genres in first-appearance order.

    Returns ``*keys, artist_name, num_records, unique_genres``. A null genre is
    kept once as a null element.

    The columns that count are first written once, so the lines are parsed once.
    Names and genres then come from the first position of each (group, genre),
    and ids are counted on their own: positions and names only go through a
    shuffle with rows that are already combined.
    """
    keys = list(keys)
    rows = stored(rows.select(*dict.fromkeys([*keys, id_col, name_col, genre_col, *order_cols])), "audit-rows")
    place = F.struct(*order_cols, F.col(name_col).alias("_name"))
    firsts = rows.groupBy(*keys, genre_col).agg(F.min(place).alias("_first"))
    in_order = F.sort_array(F.collect_list(F.struct("_first", F.col(genre_col).alias("g"))))
    genres = firsts.groupBy(*keys).agg(
        F.min("_first")["_name"].alias("artist_name"), F.transform(in_order, lambda s: s["g"]).alias("unique_genres")
    )
    counts = rows.select(*keys, id_col).distinct().groupBy(*keys).agg(F.count(id_col).alias("num_records"))
    # A key may hold a null.
    same = reduce(lambda a, b: a & b, (counts[k].eqNullSafe(genres[k]) for k in keys))
    return counts.join(genres, same).select(*(counts[k] for k in keys), "artist_name", "num_records", "unique_genres")


def csv_audit_rows(parsed_csv: DataFrame) -> DataFrame:
    """CSV sample rows with a floored decade and a complete group key."""
    decade = F.col("release_date") - F.pmod(F.col("release_date"), F.lit(10))
    return parsed_csv.withColumn("decade", decade).where(
        F.col("label_id").isNotNull() & F.col("artist_id").isNotNull() & F.col("decade").isNotNull()
    )


def name_lookup(audit: DataFrame, name: str, count_col: str = "num_records") -> DataFrame:
    """One row: groups carrying exactly ``name`` and the sum of their counts (0 if none)."""
    hits = audit.where(F.col("artist_name") == F.lit(name))
    return hits.agg(
        F.count(F.lit(1)).alias("groups"),
        F.coalesce(F.sum(count_col), F.lit(0)).cast("long").alias("releases"),
    ).select(F.lit(name).alias("artist_name"), "groups", "releases")
