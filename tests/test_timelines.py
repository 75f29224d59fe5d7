"""Label timelines, moves between labels and close names against plain versions over made-up rows."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import line_table
from groovebase.operators.breaks import best_division, lasting_breaks
from groovebase.operators.edits import close_pairs
from groovebase.plans.influence import label_moves, spread_influence
from groovebase.plans.names import name_history, names_at
from groovebase.plans.timelines import add_year_summaries, read_year_quantiles
from groovebase.sources.releases import accepted_releases


def release_line(release="1", artist=1, name="Ann", label=1, year=1990):
    return "\x01".join([release, release, "A", "t", str(artist), name, str(label), "LP", "Rock", "s", "UK", str(year)])


def division_cost(counts, breaks):
    """Cost of a division given by the places of its breaks."""
    edges = [0, *breaks, len(counts)]
    stretches = [counts[a:b] for a, b in zip(edges, edges[1:])]
    return len(breaks) * math.log(len(counts)) + sum(sum(s) * math.log(len(s) / sum(s)) for s in stretches if sum(s))


def cheapest(counts):
    """Cost of the best division, over all places of breaks."""
    penalty = math.log(len(counts))
    best = [-penalty]
    for end in range(1, len(counts) + 1):
        best.append(min(best[a] + penalty + division_cost_of(counts[a:end]) for a in range(end)))
    return best[-1]


def division_cost_of(stretch):
    return sum(stretch) * math.log(len(stretch) / sum(stretch)) if sum(stretch) else 0


def test_divisions_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(300):
        level, counts = rng.choice([0, 1, 5, 40]), [rng.randint(1, 9)]
        for _ in range(rng.randint(0, 45)):
            level = rng.choice([0, 1, 5, 40]) if rng.random() < 0.15 else level
            counts.append(rng.randint(0, 2 * level))
        counts.append(rng.randint(1, 9))
        years = [k - 20 for k, n in enumerate(counts) if n]
        found = best_division(years, [n for n in counts if n])
        places = [year + 20 for year, _, _ in found]
        assert math.isclose(division_cost(counts, places), cheapest(counts), abs_tol=1e-9)
        edges = [0, *places, len(counts)]
        levels = [sum(counts[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
        assert [low for _, low, _ in found] == pytest.approx(levels[:-1]) and [high for _, _, high in found] == pytest.approx(levels[1:])


def test_breaks_across_a_very_long_gap(spark):
    rows = [(7, -(2**31), 9), (7, 2**31 - 1, 9), (8, 1990, 3), (9, 1990, 50), (9, 1991, 50), (9, 1992, 50), (9, 1993, 1), (9, 1994, 1), (9, 1995, 1)]
    found = lasting_breaks(spark.createDataFrame(rows, "label_id int, year int, releases bigint")).orderBy("label_id", "year").collect()
    assert [tuple(row) for row in found] == [(7, -(2**31) + 1, 9.0, 0.0), (7, 2**31 - 1, 0.0, 9.0), (9, 1993, 50.0, 1.0)]
    assert lasting_breaks(spark.createDataFrame([], "label_id int, year int, releases bigint")).count() == 0


def test_year_quartiles_from_stored_summaries(spark, scratch):
    rng = random.Random(6)
    years = {1: [rng.choice([1950, 1999, 2000, int(rng.gauss(1980, 20))]) for _ in range(30_000)], 2: [-5], 3: [1990, 2010], 4: list(range(1, 101))}
    lines = [release_line(str(k), label=label, year=year) for label, own in years.items() for k, year in enumerate(own)] + ["junk"]
    rng.shuffle(lines)
    for part in range(3):
        add_year_summaries(line_table(spark, lines[part::3]), scratch)
    found = {row.label_id: row for row in read_year_quantiles(spark, scratch).collect()}
    assert found.keys() == years.keys()
    for label, own in years.items():
        row = found[label]
        assert row.lines == len(own)
        assert row.year_q1 <= row.year_median <= row.year_q3
        for share, year in ((0.25, row.year_q1), (0.5, row.year_median), (0.75, row.year_q3)):
            assert year in own
            assert sum(y < year for y in own) <= (share + 0.01) * len(own)
            assert sum(y <= year for y in own) >= (share - 0.01) * len(own)
    assert read_year_quantiles(spark, f"{scratch}/nothing").count() == 0


@pytest.mark.parametrize("closed", [False, True])
def test_influence_solves_its_equations(spark, closed):
    rng = random.Random(2)
    # Two circles of labels with few moves between them settle slowly; with ``closed`` no artist ever leaves the second.
    rows = []
    for artist in range(1500):
        side = artist % 2
        labels = [side * 20 + rng.randrange(20) for _ in range(rng.randint(1, 4))]
        if not closed and rng.random() < 0.02:
            labels.append((1 - side) * 20)
        rows += [(artist, label, 1990 + rng.randint(0, 3)) for label in labels]
    rows += [(9000, 99, 1990), (9001, 0, 1990), (9001, 77, 1991)]
    accepted = spark.createDataFrame(rows, "artist_id int, label_id int, release_date int")
    first = {}
    for artist, label, year in rows:
        first[artist, label] = min(year, first.get((artist, label), year))
    careers = defaultdict(list)
    for (artist, label), year in first.items():
        careers[artist].append((year, label))
    moves = Counter((a, b) for career in careers.values() for (_, a), (_, b) in zip(sorted(career), sorted(career)[1:]))
    found = label_moves(accepted)
    assert {(r.source, r.target): r.moves for r in found.collect()} == moves
    labels = sorted({label for _, label, _ in rows})
    matrix = np.zeros((len(labels), len(labels)))
    for (a, b), n in moves.items():
        matrix[labels.index(b), labels.index(a)] = n
    left = matrix.sum(axis=0)
    matrix = np.where(left > 0, matrix / np.maximum(left, 1), 1 / len(labels))
    exact = np.linalg.solve(np.eye(len(labels)) - 0.85 * matrix, np.full(len(labels), 0.15 / len(labels)))
    influence = {r.label_id: r.influence for r in spread_influence(accepted.select("label_id").distinct(), found).collect()}
    assert [influence[label] for label in labels] == pytest.approx(exact, rel=1e-3)
    assert sum(influence.values()) == pytest.approx(1)


def test_no_labels_have_no_influence(spark):
    none = spark.createDataFrame([], "artist_id int, label_id int, release_date int")
    assert spread_influence(none.select("label_id"), label_moves(none)).count() == 0


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_close_pairs_equal_comparing_all(spark):
    rng = random.Random(3)
    texts = {"", "a", "b", "ab"}
    for size in [1, 2, 3, 5, 8, 14, 29, 30, 31, 32, 33, 34, 35, 50, 90]:
        for _ in range(3):
            base = [rng.choice("ab 漢é🙂cdef") for _ in range(size)]
            texts.add("".join(base))
            for _ in range(6):
                changed = list(base)
                for _ in range(rng.randint(1, 3)):
                    at = rng.randint(0, len(changed))
                    changed[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "z", "🙂"])
                texts.add("".join(changed))
    ordered = sorted(texts - {""})
    expected = {(a, b, d) for k, a in enumerate(ordered) for b in ordered[k + 1 :] if abs(len(a) - len(b)) < 3 and (d := edits_between(a, b)) < 3}
    found = close_pairs(spark.createDataFrame([(t,) for t in [*texts, None]], "name string"), "name").collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_names_at_a_moment(spark):
    import datetime as dt

    day = lambda n: dt.datetime(2026, 10, n)
    tables = [
        line_table(spark, [release_line(name=name) for name in names], path=f"p{n}", arrived=day(n))
        for n, names in ((1, ["Ann", "Ane"]), (3, ["Ane"]), (5, ["Ane", "Ann"]), (7, ["Ane"]))
    ]
    whole = tables[0].unionAll(tables[1]).unionAll(tables[2]).unionAll(tables[3])
    history = name_history(accepted_releases(whole, keep=("arrived",)))
    assert [tuple(row) for row in history.orderBy("valid_from").collect()] == [
        (1, "Ane", day(1), day(5), 3, 1), (1, "Ann", day(5), day(7), 2, 1), (1, "Ane", day(7), None, 1, 0)
    ]
    asked = spark.createDataFrame([(1, day(n)) for n in (2, 5, 9)] + [(1, dt.datetime(2026, 9, 1)), (2, day(2))], "artist_id int, at timestamp")
    found = {(row.artist_id, row["at"]): row.artist_name for row in names_at(history, asked, "at").collect()}
    assert list(found.values()).count(None) == 2 and [found[1, day(n)] for n in (2, 5, 9)] == ["Ane", "Ann", "Ane"]
