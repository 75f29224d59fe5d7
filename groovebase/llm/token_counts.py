"""Token counts of whole texts for a vocabulary of merges with word ends.

Words are counted, not encoded. The words of a batch that were not seen before
become one ragged array of symbols: in each step every word finds the
lowest-ranked pair among its neighbours and merges it wherever it stands, all
words at once. What is left of a word is its number of tokens. A very long word
is merged rank by rank instead, so its cost stays near its length.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from groovebase.llm.words import slices

LONG_WORD = 2048
"""Bytes from which a word is merged rank by rank."""

MOST_WORDS = 1_000_000
"""Words whose counts a worker remembers; it starts anew when there are more."""

_PART_CHARS = 1 << 20
_HELD_WORDS = 500_000
_NEVER = np.iinfo(np.int64).max
_SPACE = regex.compile(r"\s")


def byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes take the
    letters from U+0100 on, in order.
    """
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
    return "".join(chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256))


class WordMerges:
    """The merge table of one tokenizer file, and the rules by which it finds words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path!r} is no lower-case vocabulary of merges with word ends")
        self.path = path
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = [token["content"] for token in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        ids, end = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([ids[letter] for letter in letters], dtype=np.int64)
        self.final = np.array([ids[letter + end] for letter in letters], dtype=np.int64)
        self.width = max(ids.values()) + 1
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        left, right = (np.array([ids[pair[side]] for pair in merges], dtype=np.int64) for side in (0, 1))
        self.made = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        self.same = left == right
        keys = left * self.width + right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        # A merge may make a symbol whose own next merge has a lower rank. Then the places of the first one wait for their turn.
        earliest = np.full(self.width, _NEVER)
        for side in (left, right):
            np.minimum.at(earliest, side, np.arange(len(merges)))
        self.one_by_one = earliest[self.made] < np.arange(len(merges))
        self.known: dict[str, int] = {}
        self.letters: set[str] = set()

    def assigned(self, text: str) -> bool:
        """Whether this Python's tables know every character; the tokenizer library's tables may know others."""
        new = set(text) - self.letters
        if any(unicodedata.category(letter) == "Cn" for letter in new):
            return False
        self.letters |= new
        return True

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair; a very large number where there is none."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], _NEVER)

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, lower-cased, some at a time."""
        if not text.isascii():
            if not self.assigned(text):
                letters = {letter: byte for byte, letter in enumerate(byte_letters())}
                found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
                yield [bytes(map(letters.__getitem__, word)).decode("utf-8") for word, _ in found]
                return
            # A capital sigma becomes the ordinary small one, also at the end of a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text, at = text.lower(), 0
        while at < len(text):
            gap = _SPACE.search(text, at + _PART_CHARS)
            end = gap.start() if gap else len(text)
            yield self.split.findall(text, at, end)
            at = end

    def count_words(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word."""
        sizes = np.array([len(word) for word in words], dtype=np.int64)
        counts = np.ones(len(words), dtype=np.int64)
        for k in np.flatnonzero(sizes > LONG_WORD):
            counts[k] = self._count_long(self._symbols([words[k]], sizes[k : k + 1]))
        row = np.flatnonzero((sizes > 1) & (sizes <= LONG_WORD))
        if not len(row):
            return counts
        sizes = sizes[row]
        symbols = self._symbols([words[k] for k in row], sizes)
        word = np.repeat(np.arange(len(row)), sizes)
        rank = self._ranks_within(symbols, word)
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(starts, append=len(word))
            done = lowest == _NEVER
            counts[row[word[starts[done]]]] = sizes[done]
            low = np.repeat(lowest, sizes)
            going = low != _NEVER
            symbols, word, rank, low = symbols[going], word[going], rank[going], low[going]
            hits = self._apart(np.flatnonzero(rank == low), low, word)
            if not len(hits):
                break
            symbols[hits] = self.made[low[hits]]
            stale = np.zeros(len(symbols), dtype=bool)
            stale[hits] = stale[hits - 1] = True
            left = np.ones(len(symbols), dtype=bool)
            left[hits + 1] = False
            symbols, word, rank, stale = symbols[left], word[left], rank[left], np.flatnonzero(stale[left])
            rank[stale] = self._ranks_within(symbols, word, stale)
        return counts

    def _symbols(self, words: list[bytes], sizes: np.ndarray) -> np.ndarray:
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols, last = self.inner[data], np.cumsum(sizes) - 1
        symbols[last] = self.final[data[last]]
        return symbols

    def _ranks_within(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Rank of the pair that begins at each place; a word's last symbol begins none."""
        at = np.arange(len(symbols)) if at is None else at
        after = np.minimum(at + 1, len(symbols) - 1)
        inside = (word[at] == word[after]) & (after > at)
        return np.where(inside, self.ranks(symbols[at], symbols[after]), _NEVER)

    def _apart(self, hits: np.ndarray, low: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Of the places with the pair to merge, those that merge now: the leftmost goes first, and no two overlap."""
        first = np.diff(word[hits], prepend=-1) != 0
        hits = hits[first | ~self.one_by_one[low[hits]]]
        return _every_other(hits, hits - 1)

    def _count_long(self, symbols: np.ndarray) -> int:
        """Tokens of one long word, merged rank by rank over linked places."""
        size = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        rank = self._ranks_within(symbols, np.zeros(size, dtype=np.int64))
        waiting: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def wait(places: np.ndarray) -> None:
            places = places[rank[places] != _NEVER]
            places = places[np.argsort(rank[places], kind="stable")]
            for some in np.split(places, np.flatnonzero(np.diff(rank[places])) + 1):
                if len(some):
                    lowest = int(rank[some[0]])
                    if lowest not in waiting:
                        heapq.heappush(queue, lowest)
                    waiting.setdefault(lowest, []).append(some)

        wait(np.arange(size))
        count = size
        while queue:
            lowest = heapq.heappop(queue)
            places = np.unique(np.concatenate(waiting.pop(lowest)))
            places = places[rank[places] == lowest]
            if self.one_by_one[lowest] and len(places) > 1:
                waiting[lowest] = [places[1:]]
                heapq.heappush(queue, lowest)
                places = places[:1]
            elif self.same[lowest]:
                places = _every_other(places, before[places])
            if not len(places):
                continue
            gone = after[places]
            symbols[places], rank[gone] = self.made[lowest], _NEVER
            after[places] = after[gone]
            inner = places[after[places] < size]
            before[after[inner]] = inner
            count -= len(places)
            changed = np.unique(np.concatenate([places, before[places]]))
            changed = changed[changed >= 0]
            follows = np.minimum(after[changed], size - 1)
            rank[changed] = np.where(after[changed] < size, self.ranks(symbols[changed], symbols[follows]), _NEVER)
            wait(changed)
        return count

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text; the string of a special token inside a text counts as one token."""
        totals = np.zeros(len(texts), dtype=np.int64)
        held, size = [], 0
        for row, text in enumerate(texts):
            totals[row] = sum(1 for _ in self.special.finditer(text))
            for piece in self.special.split(text):
                for some in self.words(piece):
                    held.append((row, some))
                    size += len(some)
                    if size >= _HELD_WORDS:
                        self._settle(held, totals)
                        held, size = [], 0
        self._settle(held, totals)
        return totals

    def _settle(self, held: list[tuple[int, list[str]]], totals: np.ndarray) -> None:
        """Add up the tokens of the words held back, merging those that are new."""
        words = set().union(*(some for _, some in held))
        new = list(words - self.known.keys())
        if len(self.known) + len(new) > MOST_WORDS:
            self.known.clear()
            new = list(words)
        self.known.update(zip(new, self.count_words([word.encode("utf-8") for word in new]).tolist(), strict=True))
        for row, some in held:
            totals[row] += sum(map(self.known.__getitem__, some))


def _every_other(places: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Drop every second place of a chain in which each place directly follows the last."""
    at = np.arange(len(places))
    follows = np.append(False, places[:-1] == before[1:])[: len(places)]
    return places[(at - np.maximum.accumulate(np.where(follows, 0, at))) % 2 == 0]


@lru_cache(maxsize=2)
def load_merges(path: str) -> WordMerges:
    """The merges of a tokenizer file, read once in each Python process."""
    return WordMerges(path)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``; repeated rows are kept, further columns are not.

    ``n_bytes`` is the length of the text in UTF-8. A null or empty text has no
    bytes and no tokens. ``tokenizer_file`` must exist on every worker.
    """

    def run(batches):
        merges = load_merges(tokenizer_file)
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                texts = pc.fill_null(part.column(1), "")
                sizes = pc.binary_length(texts).cast(pa.int64())
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), "n_bytes": sizes, "n_tokens": merges.count(texts.to_pylist())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``.

    ``tokenizer_file`` defaults to the lower-case vocabulary in the folder ``TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
