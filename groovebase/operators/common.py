"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, but with its columns computed before any later filter.

    Catalyst pushes a filter below the projection that defines its columns by
    substituting the column definitions into the condition. For the text
    parsers that would copy the line split and integer checks into the filter
    and compute them again in the projection (measured at 3-4x the parse cost).
    Passing the row through a one-element ``inline`` generator keeps the
    projection and the filter apart; it is a narrow, per-row step with no
    shuffle.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
