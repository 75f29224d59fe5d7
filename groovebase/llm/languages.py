"""Language identification by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors over hashed byte n-grams. Each language
of a bounded training sample is clustered into a few centroids; a text takes the
language of the centroid with the highest cosine. Texts further from it than the
training texts are marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovebase.llm.tables import written
from groovebase.llm.words import flat, slices

WIDTH = 4096
"""Length of the vectors; n-grams are hashed into it."""

UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[:65] = 32  # digits, signs and white space say little about a language


def gram_counts(column: pa.Array) -> np.ndarray:
    """Damped counts of the hashed 2- and 3-byte grams of every whole text, one row each."""
    data, offsets = flat(column)
    codes = _LOWER[data]
    pairs = np.zeros(len(codes), dtype=np.uint32)
    triples = np.zeros(len(codes), dtype=np.uint32)
    pairs[:-1] = codes[:-1] << 8 | codes[1:]
    triples[:-2] = pairs[:-2] << 8 | codes[2:]
    hashed = [((g * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int16) for g in (pairs + np.uint32(1 << 24), triples)]
    out = np.zeros((len(offsets) - 1, WIDTH), dtype=np.float32)
    for row, (a, b) in enumerate(zip(offsets, offsets[1:], strict=False)):
        for size, grams in enumerate(hashed, 2):
            if b - a >= size:
                out[row] += np.bincount(grams[a : b - size + 1], minlength=WIDTH)
    return np.log1p(out)


def _unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from well-spread starts; always the same for the same vectors."""
    picked = [0]
    while len(picked) < min(count, len(vectors)):
        picked.append(int(np.argmin((vectors @ vectors[picked].T).max(axis=1))))
    centres = vectors[picked]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))]))
    return centres


@dataclass(frozen=True)
class LanguageModel:
    weights: np.ndarray
    centres: np.ndarray
    languages: tuple[str, ...]
    """Language of each centroid."""
    reach: np.ndarray
    """Least cosine that counts as near, for each centroid."""

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether the text is too far from every language; no letter gives ``und`` and 0."""
        lettered = np.array([any(map(str.isalpha, text or "")) for text in column.to_pylist()], dtype=bool)
        if not len(self.languages):
            return [UNKNOWN] * len(column), np.zeros(len(column)), np.ones(len(column), dtype=bool)
        cosines = _unit(gram_counts(column) * self.weights) @ self.centres.T
        best = cosines.argmax(axis=1)
        score = np.where(lettered, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
        return [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)], score, ~lettered | (score < self.reach[best])


def training_rows(docs: DataFrame, sample_rows: int, most_rows: int) -> DataFrame:
    """``known, nth, text``: up to ``sample_rows`` texts of each language, ``most_rows`` in all.

    The rows with the lowest id hashes are taken. Counted rows give a hash range
    for each language that holds about twice as many, so only these move. With
    very many different ``lang`` values each gives fewer rows, and the rarest none.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    counts = written(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "lang").limit(most_rows), "languages")
    quota = min(sample_rows, most_rows // max(1, counts.count()))
    ranges = counts.select("lang", ((2 * quota + 50) / F.col("rows")).alias("share"))
    code = F.xxhash64("doc_id")
    near = labelled.select("doc_id", "lang", "text").join(F.broadcast(ranges), "lang").where(code.cast("double") / 2.0**64 + 0.5 <= F.col("share"))
    order = Window.partitionBy("lang").orderBy(code, "doc_id", F.xxhash64("text"))
    return near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= quota).select(F.col("lang").alias("known"), "nth", "text")


def fit_languages(docs: DataFrame, sample_rows: int = 400, centroids: int = 4, most_rows: int = 20_000) -> LanguageModel:
    """Learn from at most ``sample_rows`` texts of each non-null ``lang`` and ``most_rows`` texts in all, chosen by a hash of their id."""
    texts = training_rows(docs, sample_rows, most_rows)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                rows = [row.tobytes() for row in gram_counts(part.column(2)).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(rows, pa.binary())], names=["known", "nth", "grams"])

    sample = texts.mapInArrow(run, "known string, nth int, grams binary").toArrow().sort_by([("known", "ascending"), ("nth", "ascending")])
    known = np.array(sample.column("known").to_pylist(), dtype=object)
    if not len(known):
        return LanguageModel(np.zeros(WIDTH), np.zeros((0, WIDTH)), (), np.zeros(0))
    grams = np.frombuffer(b"".join(sample.column("grams").to_pylist()), dtype=np.float16).reshape(-1, WIDTH).astype(np.float32)
    weights = (np.log((1 + len(grams)) / (1 + (grams > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors = _unit(grams * weights)
    centres, languages, reach = [], [], []
    for language in sorted(set(known)):
        own = vectors[known == language]
        found = cluster(own, centroids)
        centres.append(found)
        languages += [language] * len(found)
        reach += [np.quantile((own @ found.T).max(axis=1), 0.01)] * len(found)
    return LanguageModel(weights, np.concatenate(centres), tuple(languages), np.array(reach))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row of ``docs``.

    ``lang_pred`` is the nearest learned language, also for rejected texts;
    ``und`` stands for a null text or one without a letter.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                for few in (part.slice(k, 256) for k in range(0, part.num_rows, 256)):
                    languages, score, rejected = model.predict(few.column(1))
                    yield pa.RecordBatch.from_arrays(
                        [few.column(0), pa.array(languages, pa.string()), pa.array(score), pa.array(rejected)],
                        names=["doc_id", "lang_pred", "score", "rejected"],
                    )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; one fifth of the documents, by a checksum of the id, is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
