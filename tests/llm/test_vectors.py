"""Vector codes and hard negatives against plain versions; the vectors are made up, with nulls, ties and repeated rows."""

import hashlib

import numpy as np
import pytest

from groovebase.llm import hard_negatives, vector_codes
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, anchor_id long"


def spark_table(spark, rows):
    return spark.createDataFrame([(*row, "kept", 1) for row in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 16))
    rows = [(k, [float(np.float32(x)) for x in (centres[k % 6] + rng.normal(size=16) * 0.3) / 4], k % 4) for k in range(400)]
    rows += [(400 + k, list(rows[3][1]), 3 if k % 2 else None) for k in range(40)]  # copies of one vector
    rows += [rows[50], rows[7], (900, None, 1), (901, [None] * 16, 1), (902, [float("nan")] + [0.0] * 15, 1)]
    rows += [(903, [float("inf")] * 16, 1), (904, [], 1), (905, [0.5] * 8, 1), (906, [0.0] * 16, 2), (None, [0.25] * 16, 2)]
    return rows


def sound(rows):
    return [row for row in rows if row[1] is not None and len(row[1]) == 16 and all(x is not None and np.isfinite(x) for x in row[1])]


@pytest.mark.parametrize("entries", [5, 16])
def test_codes_equal_plain_clustering(spark, odd_vectors, entries):
    table = spark_table(spark, odd_vectors)
    books = vector_codes.fit_codebooks(table, parts=4, entries=entries, rounds=3)
    rows = sound(odd_vectors)
    points = np.floor(np.array([row[1] for row in rows], dtype=float) * 4096).astype(int).reshape(len(rows), 4, 4)
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0], rows[i][1]))[:entries]
    expected = points[first].swapaxes(0, 1).copy()
    measured = lambda: ((points[:, :, None] - expected[None]) ** 2).sum(axis=3)
    for _ in range(3):
        nearest = measured().argmin(axis=2)
        for part in range(4):
            for entry in set(nearest[:, part]):
                own = points[nearest[:, part] == entry, part]
                expected[part, entry] = own.sum(axis=0) // len(own)
    assert (books.entries == expected).all()
    assert books.sha256() == hashlib.sha256(",".join(str(x) for part in expected for entry in part for x in entry).encode()).hexdigest()
    coded = vector_codes.encode_vectors(table, books, ("vec_id", "label")).collect()
    codes, errors = measured().argmin(axis=2), measured().min(axis=2).sum(axis=1)
    key = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted(((r.vec_id, r.label, tuple(r.codes), r.error) for r in coded), key=key) == sorted(
        ((row[0], row[2], tuple(code), error) for row, code, error in zip(rows, codes.tolist(), errors.tolist(), strict=True)), key=key
    )
    near = books.restore(codes) - np.array([row[1] for row in rows], dtype=float)
    assert np.allclose((near**2).sum(axis=1) * 4096**2, errors, rtol=0.05, atol=2000)


def test_few_or_no_vectors(spark, odd_vectors):
    empty = spark_table(spark, [])
    assert vector_codes.fit_codebooks(empty) is None
    assert vector_codes.fit_codebooks(spark_table(spark, odd_vectors[-8:-3])) is None
    one = spark_table(spark, odd_vectors[:1])
    books = vector_codes.fit_codebooks(one, parts=4)
    assert books.entries.shape == (4, 1, 4) and vector_codes.encode_vectors(one, books).first().error == 0
    assert vector_codes.encode_vectors(empty, books).count() == 0
    assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(one, F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("at_once", [16_384, 15])
def test_hard_negatives_equal_plain_search(spark, odd_vectors, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    table = spark_table(spark, odd_vectors).repartition(3)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    rows = sorted({(row[0], row[2], tuple(row[1])) for row in sound(odd_vectors) if row[0] is not None and row[2] is not None})
    ids, labels = [row[0] for row in rows], [row[1] for row in rows]
    scaled = np.floor(np.array([row[2] for row in rows]) * 256)
    expected = []
    for a in range(len(rows)):
        if ids[a] % 10:
            continue
        scores = (scaled @ scaled[a]).astype(int).tolist()
        order = sorted(range(len(rows)), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[a] and ids[j] != ids[a]][:5]:
            hard = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            expected += [(ids[a], ids[p], k + 1, ids[n], scores[p], scores[n]) for k, n in enumerate(hard[:3])]
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 100


@pytest.mark.parametrize("share", [-0.1, 0.0, 0.3, 0.8])
def test_threshold_join_finds_all_pairs(share):
    rng = np.random.default_rng(9)
    queries, rows = (np.floor(rng.normal(size=(n, 37)) * 100) for n in (40, 300))
    rows[0] = queries[0]
    scores = queries @ rows.T
    least = np.quantile(scores, 0.5 + share / 2, axis=1) if share else np.zeros(40)
    query, row, score = hard_negatives.pairs_above(queries, rows, least)
    assert sorted(zip(query, row, score, strict=True)) == [(q, r, scores[q, r]) for q, r in zip(*np.nonzero(scores >= least[:, None]), strict=True)]
