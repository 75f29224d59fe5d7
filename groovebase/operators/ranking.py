"""Per-group top-k, ranking and arg-max filters.

Top-k keeps the rank filter directly on the window so that Spark plans a
``WindowGroupLimit`` and cuts each group to k rows before the shuffle; the rows
ranked are always aggregates (labels, artists, genres), never raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], k: int, rank_col: str | None = None
) -> DataFrame:
    """At most ``k`` rows per group in ``order_cols`` order; ties beyond k add no rows."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def rank_by_value(df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str = "rank") -> DataFrame:
    """``rank`` = 1 + the number of rows of the group with a strictly larger ``value_col``.

    The same result as ``rank()`` over the value descending, without sending a
    whole group to one task: rows are first counted per distinct value, ranks
    are running sums over those few distinct values (for counts, at most about
    ``sqrt(2 * total)`` per group), and the ranks are joined back. A null value
    ranks after every non-null value, as with ``rank()``.
    """
    group_cols = list(group_cols)
    hist = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.select(
        *[F.col(c).alias(f"_r_{c}") for c in [*group_cols, value_col]],
        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    cond = [df[c].eqNullSafe(ranks[f"_r_{c}"]) for c in [*group_cols, value_col]]
    return df.join(ranks, cond, "inner").drop(*[f"_r_{c}" for c in [*group_cols, value_col]])


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the global maximum (ties kept).

    The maximum is a scalar subquery: one partial-aggregated pass, then a filter.
    """
    top = df.select(F.max(col)).scalar()
    return df.where(F.col(col) == top)


def first_row(df: DataFrame, order_cols: Sequence[Column]) -> DataFrame:
    """The single first row in ``order_cols`` order (a top-1 report, taken with a bounded sort)."""
    return df.orderBy(*order_cols).limit(1)
