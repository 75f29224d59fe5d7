"""Document quality: fixed rules first, then boosted trees over document statistics.

The trees are trained on a bounded sample of labelled documents and shipped to
the tasks as flat node arrays. More repetition, symbols or copied lines can only
lower a document's score (monotonic constraints).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.llm.boosting import Trees, fit_trees
from groovebase.llm.words import flat, lines, mix, slices, windows, words

SYMBOLS = "#*$%&|<>"
FEATURES = (
    "repeat_share", "symbol_share", "dup_line_share", "digit_share", "log_words", "mean_word_chars",
    "distinct_share", "upper_share", "comma_share", "stop_share", "line_words", "long_word_share",
)
MONOTONE = {0: -1, 1: -1, 2: -1}
"""Repeated words, symbols and copied lines never raise the score."""


def _per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(mask) + 1, dtype=np.int64)
    np.cumsum(mask, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs at least twice."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def document_statistics(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Whole-text counts of every row, and the feature matrix made from them.

    Words and lines are compared by 64-bit codes. A null or empty text has
    zero for every count.
    """
    data, offsets = flat(column)
    rows = len(offsets) - 1
    spans = words(column)
    n_words = np.bincount(spans.row, minlength=rows)
    size = np.diff(offsets)
    white = _per_row((data == 32) | ((data >= 9) & (data <= 13)), offsets)
    word_chars = size - white - _per_row((data & 0xC0) == 0x80, offsets)
    n_symbols = _per_row(np.isin(data, np.frombuffer(SYMBOLS.encode(), dtype=np.uint8)), offsets)

    line = lines(column)
    first = np.searchsorted(spans.start, line.start)
    filled = np.searchsorted(spans.start, line.end) > first
    keys = mix(line.code[filled]) ^ mix(line.row[filled].astype(np.uint64))
    n_lines = np.bincount(line.row[filled], minlength=rows)
    distinct = np.bincount(line.row[filled][np.unique(keys, return_index=True)[1]], minlength=rows)

    codes, at = windows(spans.code, spans.row, 5)
    hit = at[_repeated(codes ^ mix(spans.row[at].astype(np.uint64)))]
    cover = np.zeros(len(spans.row) + 5, dtype=np.int64)
    np.add.at(cover, hit, 1)
    np.add.at(cover, hit + 5, -1)
    n_repeat = np.bincount(spans.row[np.cumsum(cover)[: len(spans.row)] > 0], minlength=rows)

    counts = {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
        "n_dup_lines": n_lines - distinct, "n_repeat_words": n_repeat,
    }
    vocabulary = spans.row[np.unique(spans.code ^ mix(spans.row.astype(np.uint64)), return_index=True)[1]]
    length = spans.end - spans.start
    some, chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    matrix = np.stack([
        n_repeat / some,
        n_symbols / chars,
        counts["n_dup_lines"] / np.maximum(n_lines, 1),
        _per_row((data >= 48) & (data <= 57), offsets) / chars,
        np.log1p(n_words),
        word_chars / some,
        np.bincount(vocabulary, minlength=rows) / some,
        _per_row((data >= 65) & (data <= 90), offsets) / chars,
        _per_row((data == 44) | (data == 46), offsets) / some,
        np.bincount(spans.row[length <= 3], minlength=rows) / some,
        n_words / np.maximum(n_lines, 1),
        np.bincount(spans.row[length > 20], minlength=rows) / some,
    ], axis=1)
    return counts, matrix


@dataclass(frozen=True)
class QualityModel:
    trees: Trees
    threshold: float


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, clean_kept: float = 0.995) -> QualityModel:
    """Train on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad). The threshold is
    the score that ``clean_kept`` of the good documents of a held-out quarter
    reach. Without labels of both kinds every document passes.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def measure(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                _, matrix = document_statistics(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(list(matrix), type=pa.list_(pa.float64()))], names=["quality", "x"]
                )

    sample = texts.mapInArrow(measure, "quality int, x array<double>").toArrow()
    if not sample.num_rows:
        return QualityModel(fit_trees(np.zeros((0, len(FEATURES))), np.zeros(0)), 0.0)
    matrix = np.array(sample.column("x").to_pylist(), dtype=np.float64)
    good = np.asarray(sample.column("quality")).astype(np.float64)
    order = np.lexsort([*matrix.T, good])  # the same model whatever order the rows arrive in
    matrix, good = matrix[order], good[order]
    held = np.arange(len(good)) % 4 == 3
    trees = fit_trees(matrix[~held], good[~held], MONOTONE)
    scores = trees.score(matrix[held & (good == 1)])
    return QualityModel(trees, float(np.quantile(scores, 1 - clean_kept)) if len(scores) and good.min() == 0 else 0.0)


def judge(column: pa.Array, model: QualityModel, least_words: int = 10, most_repeated: int = 20) -> dict[str, np.ndarray]:
    """The counts of every text, whether a fixed rule fails it, its score, and whether it is kept."""
    counts, matrix = document_statistics(column)
    n = counts["n_words"]
    failed = (n < least_words) | (100 * counts["n_repeat_words"] > most_repeated * n)
    score = model.trees.score(matrix)
    return counts | {"base_failed": failed, "kept": ~failed & (score >= model.threshold), "quality_score": score}


def quality_report(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per document: ``doc_id``, the five counts, ``base_failed``, ``kept`` and ``quality_score``.

    A null text counts as empty and fails. Repeated rows are judged alike.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = judge(part.column(1), model)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found.values())], names=["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, quality_score double",
    )


def keep_good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(judge(part.column(part.schema.get_field_index("text")), model)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document with a model trained on the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality_report(docs, model)
