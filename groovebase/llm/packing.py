"""Pack token ids of documents into rows of a fixed length, best fit first.

Documents longer than a row are cut into full rows and a rest; nothing is lost.
Rests are placed from the longest to the shortest, each into the row with the
least room that still holds it. A segment tree over the room left finds that row
in logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.llm.byte_pairs import SPLIT_PATTERN, load_tokens
from groovebase.llm.words import slices

def token_ids(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids`` of every text by the ``tiktoken`` library, as little-endian unsigned 32-bit integers."""

    def run(batches):
        encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_tokens(rank_file).ranks, special_tokens={})
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                ids = [np.array(encoder.encode_ordinary(text or ""), dtype="<u4").tobytes() for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary")


Piece = tuple[int, int, np.ndarray]
"""Document id, offset of the piece in the document, token ids."""


class RoomTree:
    """Open rows by the room they have left; ``take`` finds the least room that is enough."""

    def __init__(self, most: int):
        self.width = 1 << most.bit_length()
        self.rows: dict[int, list[int]] = {}
        self.filled = [0] * (2 * self.width)

    def add(self, room: int, row: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(room, row)``, or None when no row has ``need`` room."""
        node = need + self.width
        while not self.filled[node]:
            while node & 1:
                node >>= 1  # a right child: everything beyond lies to the right of its parent
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.width
        self._count(room, -1)
        return room, self.rows[room].pop()

    def _count(self, room: int, by: int) -> None:
        node = room + self.width
        while node:
            self.filled[node] += by
            node >>= 1


def pack_pieces(pieces: list[Piece], length: int) -> list[list[Piece]]:
    """Best-fit-decreasing packing of pieces no longer than ``length``; ties go by document id and offset."""
    tree, rows = RoomTree(length), []
    for piece in sorted(pieces, key=lambda p: (-len(p[2]), p[0] is None, p[0] or 0, p[1])):
        found = tree.take(len(piece[2]))
        if found is None:
            found = length, len(rows)
            rows.append([])
        rows[found[1]].append(piece)
        if found[0] > len(piece[2]):
            tree.add(found[0] - len(piece[2]), found[1])
    return rows


def pack_tokens(
    encoded: DataFrame, length: int = 2048, pad_id: int = 50256, window_tokens: int = 8_000_000, vocabulary: int = 1 << 16
) -> DataFrame:
    """One row per packed sequence from ``doc_id`` and ``ids`` (unsigned 32-bit, little-endian).

    * ``part``, ``row``: the input partition and the row's number in it
    * ``ids``: ``length`` token ids, padded with ``pad_id``
    * ``positions``: ``length`` positions, which restart at 0 with every segment and in the padding
    * ``cu_seqlens``: cumulative segment lengths, from 0 to the tokens in use
    * ``doc_ids``, ``doc_offsets``: the document and the offset in it that each segment comes from

    ``ids`` and ``positions`` are little-endian integers of 16 bits where
    ``vocabulary`` (the number of token ids), ``pad_id`` and ``length`` allow it,
    else of 32 bits; an id that doesn't fit is an error. Each partition packs on
    its own, ``window_tokens`` at a time, so that no shuffle is needed and memory
    is bounded. Documents without tokens take no room.
    """
    kind = np.dtype("<u2" if max(vocabulary - 1, pad_id, length) < 1 << 16 else "<u4")

    def rows_of(rows: list[list[Piece]], part: int, first: int) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(rows), 1024):
            some = rows[at : at + 1024]
            ids = np.full((len(some), length), pad_id, dtype=kind)
            positions = np.zeros((len(some), length), dtype=kind)
            borders = []
            for k, row in enumerate(some):
                ends = np.cumsum([0] + [len(p[2]) for p in row])
                ids[k, : ends[-1]] = np.concatenate([p[2] for p in row])
                positions[k] = np.arange(length) - np.repeat([*ends], np.diff([*ends, length]))
                borders.append(ends.tolist())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part] * len(some), pa.int32()),
                    pa.array(range(first + at, first + at + len(some)), pa.int64()),
                    pa.array([row.tobytes() for row in ids], pa.binary()),
                    pa.array([row.tobytes() for row in positions], pa.binary()),
                    pa.array(borders, pa.list_(pa.int32())),
                    pa.array([[p[0] for p in row] for row in some], pa.list_(pa.int64())),
                    pa.array([[p[1] for p in row] for row in some], pa.list_(pa.int64())),
                ],
                names=["part", "row", "ids", "positions", "cu_seqlens", "doc_ids", "doc_offsets"],
            )

    def run(batches):
        part, done, held, waiting = TaskContext.get().partitionId(), 0, 0, []
        for batch in batches:
            for doc, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tokens = np.frombuffer(data or b"", dtype="<u4")
                if len(tokens) and tokens.max() > np.iinfo(kind).max:
                    raise ValueError(f"token id {tokens.max()} of document {doc} lies outside the vocabulary of {vocabulary}")
                waiting += [(doc, at, tokens[at : at + length].astype(kind)) for at in range(0, len(tokens), length)]
                held += len(tokens)
                if held >= window_tokens:
                    rows = pack_pieces(waiting, length)
                    yield from rows_of(rows, part, done)
                    done, held, waiting = done + len(rows), 0, []
        yield from rows_of(pack_pieces(waiting, length), part, done)

    return encoded.select("doc_id", "ids").mapInArrow(
        run,
        "part int, row long, ids binary, positions binary, cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>",
    )


def packed_sequences(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """All documents as packed rows of 2,048 tokens.

    ``rank_file`` defaults to the multilingual table in the folder ``TOKENIZER_DIR``.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return pack_tokens(token_ids(spark.read.parquet(f"{data_dir}/documents.parquet"), rank_file))
