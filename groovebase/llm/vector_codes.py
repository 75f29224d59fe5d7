"""Vector compression by product codes: each part of a vector becomes the number of the nearest codebook entry.

Components are scaled to integers, so codebooks and codes come out the same
however the rows are divided. The nearest entry is found through a grid: a part
falls into a cell, a cell remembers which entries can be nearest to any point in
it (none is dropped unless another entry is nearer to the whole cell), and only
those are measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.llm.tables import written

LARGEST = 1 << 15
"""Size from which a component counts as infinite, so that squared distances fit 64 bits."""

MOST_CELLS = 200_000
"""Cells that a worker remembers for one codebook; it starts anew when there are more."""

_ROWS = 4096


class CellGrid:
    """Nearest entries of one codebook, with the candidates of each cell remembered."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = np.sqrt(((entries[:, None] - entries[None]) ** 2).sum(axis=2).astype(float))
        nearest = np.where(apart > 0, apart, np.inf).min(axis=1)
        typical = np.median(nearest[np.isfinite(nearest)]) if np.isfinite(nearest).any() else 1
        # Half the usual distance between entries, from corner to corner.
        self.width = max(1, int(typical / (2 * np.sqrt(entries.shape[1]))))
        self.cells: dict[bytes, np.ndarray] = {}

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries may be nearest to a point in it."""
        low = cells[:, None] * self.width
        below, above = low - self.entries, self.entries - (low + self.width - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(abs(below), abs(above)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each point, the lowest of equally near ones, and the squared distance."""
        cells = np.ascontiguousarray(points // self.width)
        keys, first, inverse = np.unique(cells.view(f"V{cells.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
        names = [key.tobytes() for key in keys]
        if len(self.cells) + len(names) > MOST_CELLS:
            self.cells.clear()
        new = [k for k, name in enumerate(names) if name not in self.cells]
        self.cells.update(zip((names[k] for k in new), self.candidates(cells[first[new]]), strict=True))
        row, entry = np.nonzero(np.stack([self.cells[name] for name in names])[inverse])
        distance = ((points[row] - self.entries[entry]) ** 2).sum(axis=1)
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        least = np.minimum.reduceat(distance, starts)
        hits = np.flatnonzero(distance == least[row])
        return entry[hits[np.diff(row[hits], prepend=-1) != 0]], least


@dataclass(frozen=True)
class Codebooks:
    """Entries by part and number, as integers of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Digest of all components in order, as decimal text."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def restore(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that rows of codes stand for, up to the rounding of a component to the middle of its step."""
        parts = [book[codes[:, part]] for part, book in enumerate(self.entries)]
        return (np.concatenate(parts, axis=1) + 0.5) / self.scale


@lru_cache(maxsize=2)
def _grids(data: bytes, shape: tuple[int, int, int]) -> list[CellGrid]:
    """The grids of all parts, kept between the tasks of a worker."""
    return [CellGrid(book) for book in np.frombuffer(data, dtype=np.int64).reshape(shape)]


def usable_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows whose vector is complete, finite and divides into equal parts."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    return vectors.where((F.size("embedding") > 0) & (F.size("embedding") % parts == 0) & sound)


def _scaled(column: pa.Array, scale: int, dimension: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(-1, dimension)


def _coded(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows at a time: the rows, their integer parts, codes and squared distances. The vector is the last column."""
    grids = _grids(books.entries.tobytes(), books.entries.shape)
    for batch in batches:
        for rows in (batch.slice(at, _ROWS) for at in range(0, batch.num_rows, _ROWS)):
            points = _scaled(rows.column(rows.num_columns - 1), books.scale, books.dimension).reshape(rows.num_rows, len(grids), -1)
            found = [grid.nearest(points[:, part]) for part, grid in enumerate(grids)]
            yield rows, points, np.stack([code for code, _ in found], axis=1), sum(distance for _, distance in found)


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> Codebooks | None:
    """Learn the codebooks from all rows; None when no row is usable.

    They start as the vectors with the smallest ids, and only vectors as long as
    the first of these count. In each round every entry moves to the mean of the
    parts nearest to it, rounded down; an entry without parts stays.
    """
    usable = usable_vectors(vectors, parts)

    def smallest(df: DataFrame) -> list[list[float]]:
        return [row.embedding for row in df.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()]

    seeds = smallest(usable)
    if not seeds:
        return None
    if any(len(seed) != len(seeds[0]) for seed in seeds):
        seeds = smallest(usable.where(F.size("embedding") == len(seeds[0])))
    start = np.floor(np.array(seeds, dtype=np.float64) * scale).astype(np.int64)
    books = Codebooks(np.ascontiguousarray(start.reshape(len(seeds), parts, -1).swapaxes(0, 1)), scale)
    same = usable.where(F.size("embedding") == books.dimension).select("embedding")
    width = books.entries.shape[2]
    sums = [f"s{k}" for k in range(width)]
    for _ in range(rounds):

        def run(batches, books=books):
            # One row for each part and entry: the number of parts nearest to it and the sums of their components.
            total = np.zeros((*books.entries.shape[:2], width + 1), dtype=np.int64)
            for _, points, codes, _ in _coded(batches, books):
                for part in range(len(total)):
                    np.add.at(total[part, :, 0], codes[:, part], 1)
                    np.add.at(total[part, :, 1:], codes[:, part], points[:, part])
            part, entry = np.nonzero(total[:, :, 0])
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (part, entry, *total[part, entry].T)], names=["part", "entry", "n", *sums])

        pieces = same.mapInArrow(run, ", ".join(f"{name} long" for name in ("part", "entry", "n", *sums)))
        # At most one row for each entry comes back.
        means = pieces.groupBy("part", "entry").agg(*[F.sum(name).alias(name) for name in ("n", *sums)]).collect()
        moved = books.entries.copy()
        for part, entry, n, *components in means:
            moved[part, entry] = [component // n for component in components]
        books = Codebooks(moved, scale)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The ``keep`` columns, ``codes`` (one byte a part) and ``error`` (squared distance to the vector they stand for).

    Rows without a complete, finite vector of the codebooks' length are left out;
    repeated rows are kept. A codebook may have up to 256 entries.
    """
    usable = usable_vectors(vectors, len(books.entries)).where(F.size("embedding") == books.dimension)
    chosen = usable.select(*keep, "embedding")

    def run(batches):
        for rows, _, codes, error in _coded(batches, books):
            packed = pa.array([code.tobytes() for code in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], packed, pa.array(error)], names=[*keep, "codes", "error"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in chosen.schema.fields[:-1])
    return chosen.mapInArrow(run, f"{schema}, codes binary, error long")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all vectors in hex, their errors, and the summed error of each label, which shows the labels that compress badly."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    books = fit_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = written(encode_vectors(vectors, books, ("vec_id", "label")), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of")), "left").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )
