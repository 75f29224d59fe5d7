"""Lasting changes in yearly series, found by dividing each series into stretches of constant level.

A division costs ``ln(n)`` for every break in a series of ``n`` years, and for
every stretch of ``m`` years with ``S`` releases ``S * ln(m / S)`` (0 without
releases): the fit of a constant yearly rate. The cheapest division is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_division(years: list[int], counts: list[int]) -> list[tuple[int, float, float]]:
    """``year, before, after`` for every break of the cheapest division.

    ``years`` are the years with releases, ascending; the years between them have
    none. ``year`` is the first after the break, ``before`` and ``after`` are the
    yearly levels of the stretches on its sides.

    A break inside a run of years without releases is never cheaper than one at
    an end of the run, so only the borders of years with releases are tried, and
    the work doesn't grow with the length of the gaps.
    """
    first, total = years[0], years[-1] - years[0] + 1
    borders = np.array(sorted({y - first + side for y in years for side in (0, 1)}), dtype=np.float64)
    before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(np.array(years) - first, borders)].astype(np.float64)
    penalty = math.log(total)
    cost, last = np.full(len(borders), -penalty), np.zeros(len(borders), dtype=np.int64)
    open_starts = np.array([0])
    for at in range(1, len(borders)):
        size = before[at] - before[open_starts]
        length = borders[at] - borders[open_starts]
        upto = cost[open_starts] + np.where(size > 0, size * np.log(length / np.maximum(size, 1)), 0)
        best = upto.argmin()
        cost[at], last[at] = upto[best] + penalty, open_starts[best]
        # A start that costs more than a break here would can't become the best for any later end.
        open_starts = np.append(open_starts[upto < cost[at]], at)
    ends = [len(borders) - 1]
    while ends[-1]:
        ends.append(int(last[ends[-1]]))
    ends.reverse()
    levels = [(before[b] - before[a]) / (borders[b] - borders[a]) for a, b in zip(ends, ends[1:], strict=False)]
    return [(first + int(borders[at]), float(low), float(high)) for at, low, high in zip(ends[1:-1], levels, levels[1:], strict=False)]


def lasting_breaks(yearly: DataFrame, key: str = "label_id") -> DataFrame:
    """``key, year, before, after`` from ``key, year, releases``, one row per key and year with releases.

    A key's series has as many rows as it has different years, however many lines stand behind them.
    """
    series = yearly.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("year", "releases"))).alias("series"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, points in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                breaks = best_division([p["year"] for p in points], [p["releases"] for p in points])
                rows += [(name, *found) for found in breaks]
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = (pa.int32(), pa.int32(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[key, "year", "before", "after"])

    return series.mapInArrow(run, f"{key} int, year int, before double, after double")
