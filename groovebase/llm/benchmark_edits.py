"""Benchmark decontamination that tolerates edits.

An item with an error budget of e characters is cut into e + 1 pieces. At most
e edits leave one piece untouched, so every document that holds the item within
its budget holds a piece exactly. All pieces are searched at once; each hit is
verified with Myers' bit-parallel edit distance. Case and white space don't
count.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.llm.words import slices


def normalized(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def least_distance(pattern: str, text: str) -> int:
    """Fewest edits that turn ``pattern`` into any substring of ``text``."""
    full = (1 << len(pattern)) - 1
    top = 1 << (len(pattern) - 1) if pattern else 0
    places: dict[str, int] = {}
    for at, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << at
    up, down, score = full, 0, len(pattern)
    best = score
    for char in text:
        same = places.get(char, 0)
        across = (((same & up) + up) ^ up) | same
        rise, fall = down | (full & ~(across | up)), up & across
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall, kept = rise << 1 & full, fall << 1 & full, same | down
        up, down = fall | (full & ~(kept | rise)), rise & kept
    return best


def _one_word(left: str, right: str) -> bool:
    """Whether two neighbouring characters belong to one word or number; letters without case, as in Chinese, stand alone."""
    return all(char.isdigit() or char.lower() != char.upper() for char in (left, right))


class ItemSearch:
    """All pieces of a block of items, ready to be searched in any text.

    Items shorter than ``least_chars`` must stand in a text unchanged and as whole words.
    """

    def __init__(self, items: list[tuple[int | None, str]], error_share: float, least_chars: int = 0):
        self.least_chars = least_chars
        self.items = [(item, text, int(error_share * len(text)) if len(text) >= least_chars else 0) for item, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def matches(self, text: str | None) -> dict[int, int]:
        """Item ids found in the text and their edit distances."""
        found: dict[int, int] = {}
        if not len(self.automaton):
            return found
        tried: set[tuple[int, int]] = set()
        text = normalized(text)
        for last, places in self.automaton.iter(text):
            for number, end in places:
                item, pattern, budget = self.items[number]
                start = last + 1 - end
                if len(pattern) < self.least_chars:
                    after = start + len(pattern)
                    if (start and _one_word(text[start - 1], pattern[0])) or (after < len(text) and _one_word(pattern[-1], text[after])):
                        continue
                # Hits whose starts differ by less than the budget lie in one window of twice that slack.
                near = start // (budget + 1)
                if found.get(item, budget + 1) == 0 or (number, near) in tried:
                    continue
                tried.add((number, near))
                window = text[max(0, near * (budget + 1) - budget) : (near + 1) * (budget + 1) + len(pattern) + budget]
                distance = least_distance(pattern, window)
                if distance <= budget:
                    found[item] = min(distance, found.get(item, distance))
        return found


def item_blocks(benchmark: DataFrame, error_share: float, least_chars: int, block_chars: int) -> Iterator[ItemSearch]:
    """The benchmark as search blocks of about ``block_chars`` characters, so that no more than one is in memory at once."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        rows = {(row["item_id"], normalized(row["text"])) for row in own.toLocalIterator()}
        yield ItemSearch(sorted((row for row in rows if row[1]), key=lambda row: (row[0] is None, row[0] or 0, row[1])), error_share, least_chars)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, error_share: float = 0.05, least_chars: int = 20, block_chars: int = 2_000_000
) -> DataFrame:
    """``doc_id, item_id, distance`` for every benchmark item that a document holds with few edits.

    An item of n characters may differ by ``error_share`` * n edits. Items
    shorter than ``least_chars`` count where they stand unchanged, as whole words.
    Null and blank texts are ignored; all items without an id share the id null.
    Repeated rows give one match.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, distance long")
    for search in item_blocks(benchmark, error_share, least_chars, block_chars):

        def run(batches, search=search):
            for batch in batches:
                for part in slices(batch, "text"):
                    rows = [
                        (doc, item, distance)
                        for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)
                        for item, distance in search.matches(text).items()
                    ]
                    columns = zip(*rows, strict=True) if rows else ((), (), ())
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "distance"])

        found = found.unionAll(texts.mapInArrow(run, found.schema))
    return found.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_share: float = 0.05, least_chars: int = 20, block_chars: int = 2_000_000
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    for search in item_blocks(benchmark, error_share, least_chars, block_chars):

        def run(batches, search=search):
            for batch in batches:
                for part in slices(batch, "text"):
                    texts = part.column(part.schema.get_field_index("text")).to_pylist()
                    yield part.filter(pa.array([not search.matches(text) for text in texts], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edit distance."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
