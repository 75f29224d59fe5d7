"""Byte-level BPE encoding and decoding by a finite-state transducer.

The merge ranks are compiled into a transducer over bytes. A state knows every
place where the next token may still begin and the token before each; reading a
byte yields the last token of the encoding so far. States are built the first
time an input reaches them. Tokens are emitted once all open beginnings agree on
them, so the lookahead is bounded by the longest token.

Correctness rests on one property of BPE: the encoding of a prefix ends in one
certain token, and two neighbouring tokens stay apart in any text if they stay
apart on their own.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched
from typing import Self

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.llm.words import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Pieces of a text that are encoded separately; it belongs to the rank files."""

MOST_STATES = 200_000
MOST_WORDS = 300_000
SETTLE_BYTES = 4096
"""Bounds of the compiled transducer and the word cache in each worker, which start anew when full,
and the bytes of one piece after which certain tokens are emitted."""

DECODED_TOKENS = 4096
"""Tokens decoded at a time for a digest."""


class TokenTable:
    """Token bytes and merge ranks of one vocabulary; enough for decoding."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Read a rank file: one base64 token and its rank a line."""
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_stream(self, ids: Iterable[int], step: int = 1) -> Iterator[str]:
        """Text as soon as it is complete: bytes of a character split over tokens wait for the rest.

        ``step`` tokens are read at a time. Bytes that are no UTF-8 become the
        replacement character.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for some in batched(ids, step):
            if text := machine.decode(self.decode(some)):
                yield text
        if text := machine.decode(b"", final=True):
            yield text

    def decoded_sha256(self, ids: Iterable[int]) -> str:
        """Digest of the text that the ids stand for, which is never held as a whole."""
        digest = hashlib.sha256()
        for text in self.decode_stream(ids, DECODED_TOKENS):
            digest.update(text.encode("utf-8"))
        return digest.hexdigest()


class _Words(dict):
    """Pieces seen before and their token ids as bytes; a new piece goes through the transducer."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.pairs.encode_piece(word.encode("utf-8"))).tobytes()
        if len(self) >= MOST_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids


class BytePairs(TokenTable):
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(ranks)
        self._parts: dict[int, tuple[int, int] | None] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._words = _Words(self)
        self._size = {rank: len(token) for token, rank in ranks.items()}
        # A trie of all tokens: for each node its children by byte, its depth, its parent and byte, and the token that ends there.
        self._children: list[dict[int, int]] = [{}]
        self._depth, self._up, self._ends = [0], [(0, 0)], [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                after = self._children[node].get(byte)
                if after is None:
                    after = self._children[node][byte] = len(self._children)
                    self._children.append({})
                    self._depth.append(self._depth[node] + 1)
                    self._up.append((node, byte))
                    self._ends.append(-1)
                node = after
            self._ends[node] = rank
        self._shorter: dict[int, int] = {0: 0}
        self._about: dict[int, tuple[tuple[int, ...], tuple[tuple[int, int], ...]]] = {}
        self._forget()

    def _forget(self) -> None:
        self._states: list[tuple[int, tuple[int, ...]]] = [(0, (-1,))]
        self._numbers = {self._states[0]: 0}
        self._moves: dict[int, tuple[int, int]] = {}

    def merged(self, piece: bytes, below: float = float("inf")) -> list[int]:
        """Encode by merging the lowest-ranked pair again and again, with merges of rank less than ``below`` only."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte or a token that no merge makes."""
        if token not in self._parts:
            text = self.tokens[token]
            parts = self.merged(text, token) if len(text) > 1 else ()
            self._parts[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self._parts[token]

    def _apart(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) > 2 * MOST_STATES:
                self._pairs.clear()
            known = self._pairs[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        # The tokens at the border over time: each grows when the merge that makes its parent happens.
        lefts, rights = [left], [right]
        while halves := self._halves(lefts[-1]):
            lefts.append(halves[1])
        while halves := self._halves(rights[-1]):
            rights.append(halves[0])
        if len(self.tokens[lefts[-1]]) > 1 or len(self.tokens[rights[-1]]) > 1:
            return self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
        a, b = lefts.pop(), rights.pop()
        while True:
            next_left = lefts[-1] if lefts else float("inf")
            next_right = rights[-1] if rights else float("inf")
            across = self.ranks.get(self.tokens[a] + self.tokens[b], float("inf"))
            # Equal ranks merge from the left, so the left token's own merge wins a tie and the right one's loses it.
            if across < next_left and across <= next_right and across != float("inf"):
                return False
            if next_left == next_right == float("inf"):
                return True
            if next_left <= next_right:
                a = lefts.pop()
            else:
                b = rights.pop()

    def _next(self, node: int, byte: int) -> int:
        """The longest beginning of a token that ends the text, one byte further."""
        while (after := self._children[node].get(byte)) is None and node:
            node = self._suffix(node)
        return after or 0

    def _suffix(self, node: int) -> int:
        """The longest proper suffix of a node's bytes that begins a token."""
        found = self._shorter.get(node)
        if found is None:
            parent, byte = self._up[node]
            found = self._shorter[node] = self._next(self._suffix(parent), byte) if parent else 0
        return found

    def _read(self, node: int) -> tuple[tuple[int, ...], tuple[tuple[int, int], ...]]:
        """Lengths of the open beginnings at a node, and the tokens that end there with the length before their last byte."""
        found = self._about.get(node)
        if found is None:
            begins, ends, at = [], [], node
            while at:
                if self._children[at]:
                    begins.append(self._depth[at])
                if self._ends[at] >= 0:
                    ends.append((self._depth[at] - 1, self._ends[at]))
                at = self._suffix(at)
            found = self._about[node] = (*begins, 0), tuple(ends)
        return found

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """Build the transition of a state by a byte: the next state and the last token of the encoding up to there."""
        node, lasts = self._states[state]
        before = dict(zip(self._read(node)[0], lasts, strict=True))
        after = self._next(node, byte)
        begins, ends = self._read(after)
        for length, token in ends:
            if before[length] < 0 or self._apart(before[length], token):
                break
        key = after, (*[before[length - 1] for length in begins[:-1]], token)
        number = self._numbers.get(key)
        if number is None:
            number = self._numbers[key] = len(self._states)
            self._states.append(key)
        self._moves[state << 8 | byte] = number, token
        return number, token

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self._states) > MOST_STATES:
            self._forget()
        state, out, last, moves = 0, [], [], self._moves
        for byte in piece:
            state, token = moves.get(state << 8 | byte) or self._move(state, byte)
            last.append(token)
            if len(last) % SETTLE_BYTES == 0:
                end = self._agreed(last, self._read(self._states[state][0])[0])
                out += self._back(last, end)
                del last[:end]
        return out + self._back(last, len(last))

    def _back(self, last: list[int], end: int) -> list[int]:
        """Tokens up to a place, read from the last token backwards."""
        out = []
        while end > 0:
            out.append(last[end - 1])
            end -= self._size[last[end - 1]]
        return out[::-1]

    def _agreed(self, last: list[int], begins: tuple[int, ...]) -> int:
        """The furthest token border that every open beginning has behind it."""
        borders = []
        for length in begins:
            at, own = len(last) - length, set()
            while at > 0:
                own.add(at)
                at -= self._size[last[at - 1]]
            borders.append(own)
        return max(set.intersection(*borders), default=0)

    def encode(self, text: str) -> array:
        """Token ids of a whole text, as unsigned 32-bit integers."""
        return array("I", b"".join(b"".join(map(self._words.__getitem__, _SPLIT.findall(part))) for part in _parts(text)))


_SPLIT = regex.compile(SPLIT_PATTERN)
_BREAK = regex.compile(r"\S(?=\s)")
_PART_CHARS = 1 << 20


def _parts(text: str) -> Iterator[str]:
    """Cut a long text before white space that follows other characters, where the split pattern always breaks."""
    at = 0
    while len(text) - at > _PART_CHARS:
        found = _BREAK.search(text, at + _PART_CHARS)
        end = found.end() if found else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


@lru_cache(maxsize=2)
def load_ranks(path: str) -> BytePairs:
    """The encoder of a rank file, built once in each Python process."""
    return BytePairs.from_file(path)


@lru_cache(maxsize=2)
def load_tokens(path: str) -> TokenTable:
    """The vocabulary of a rank file without the encoder, read once in each Python process."""
    return TokenTable.from_file(path)


def encode_documents(docs: DataFrame, rank_file: str, verify: bool = False) -> DataFrame:
    """``doc_id, ids``: the token ids of every text as little-endian unsigned 32-bit integers.

    ``verify`` also decodes the ids and adds ``decoded_sha256``, the digest of the
    text they stand for. A null or empty text gives no ids. ``rank_file`` must
    exist on every worker.
    """

    def run(batches):
        pairs = load_ranks(rank_file)
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                ids = [pairs.encode(text or "") for text in part.column(1).to_pylist()]
                columns = {"doc_id": part.column(0), "ids": pa.array([each.tobytes() for each in ids], pa.binary())}
                if verify:
                    columns["decoded_sha256"] = pa.array([pairs.decoded_sha256(each) for each in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, ids binary" + ", decoded_sha256 string" * verify)


def token_round_trip(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return the number of tokens and digests of both.

    ``rank_file`` defaults to the multilingual table in the folder ``TOKENIZER_DIR``.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), rank_file, verify=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256"
    )
