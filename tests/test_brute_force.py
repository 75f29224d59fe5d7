"""Jobs without reference SQL, checked by round trips and by plain-Python brute force."""

import math
import re

from pyspark.sql import functions as F

from csv_rule import py_csv
from oracle import sf_dir, spark_rows
from groovebase.operators.rollup import ROLLUP_COLUMNS, merge_stored_rollups
from groovebase.plans import audits, rollups
from groovebase.sources.csv_sample import CSV_COLUMNS, NULL_MARKERS
from groovebase.sources.lines import CatalogueTables
from groovebase.sources.rollups import parse_rollup_lines


def test_rollup_text_round_trip(spark):
    folder = sf_dir("sf0.01")
    rollup = rollups.artist_decade_rollup(spark, folder).where(~F.col("artist_name").contains("\t"))
    text = rollups.format_rollup_lines(spark, folder).join(rollup.select("label_id", "artist_id", "decade"), ["label_id", "artist_id", "decade"])
    lines = text.select(F.lit("rollup").alias("path"), F.lit(0).cast("long").alias("byte_pos"), "line")
    back = merge_stored_rollups(parse_rollup_lines(lines))
    # Genres holding ';' come back split, as the stored format reads them.
    expected = rollup.select(
        "label_id", "artist_id", "decade", "artist_name", "albums_count",
        F.sort_array(F.array_distinct(F.flatten(F.transform("genres", lambda g: F.split(g, ";", -1))))).alias("genres"),
    )
    assert spark_rows(back.select(*ROLLUP_COLUMNS)) == spark_rows(expected.select(*ROLLUP_COLUMNS))


def _py_csv_audit(rows):
    """The CSV audit rules over (path, byte_pos, line) rows, in plain Python."""
    groups = {}
    for path, pos, line in sorted(rows):
        if line == "":
            continue
        reason, fields = py_csv(line)
        if reason:
            continue
        fields = fields + [None] * (len(CSV_COLUMNS) - len(fields))
        rec = dict(zip(CSV_COLUMNS, [None if v is None or v == "" or v in NULL_MARKERS else v for v in fields]))

        def as_int(v):
            return int(v) if v is not None and re.fullmatch(r"[+-]?[0-9]+", v) and abs(int(v)) < 2**63 else None

        label, artist, year = as_int(rec["label_id"]), as_int(rec["artist_id"]), as_int(rec["release_date"])
        if label is None or artist is None or year is None:
            continue
        key = (label, artist, math.floor(year / 10) * 10 if abs(year) < 2**52 else (year // 10) * 10)
        g = groups.setdefault(key, {"name": rec["artist_name"], "ids": set(), "genres": []})
        if as_int(rec["id"]) is not None:
            g["ids"].add(as_int(rec["id"]))
        if rec["genre"] not in g["genres"]:
            g["genres"].append(rec["genre"])
    return {k: (v["name"], len(v["ids"]), v["genres"]) for k, v in groups.items()}


def test_csv_audit_matches_brute_force(spark):
    folder = sf_dir("sf0.01")
    rows = [(r.path, r.byte_pos, r.line) for r in CatalogueTables(spark, folder).release_csv.collect()]
    expected = _py_csv_audit(rows)
    got = {
        (r.label_id, r.artist_id, r.decade): (r.artist_name, r.num_records, r.unique_genres)
        for r in audits.csv_artist_decade_audit(spark, folder).collect()
    }
    assert got == expected
    top = max(v[1] for v in expected.values())
    busiest = {k for k, v in expected.items() if v[1] == top}
    assert {(r.label_id, r.artist_id, r.decade) for r in audits.audit_busiest_groups(spark, folder).collect()} == busiest
    first = min(busiest)
    assert [tuple(r) for r in audits.audit_busiest_group_genres(spark, folder).collect()] == [(*first, expected[first][2])]
    name = audits.DEFAULT_ARTIST
    named = [v for v in expected.values() if v[0] == name]
    assert audits.artist_group_count(spark, folder).collect()[0].groups == len(named)
    assert audits.artist_release_total(spark, folder).collect()[0].releases == sum(v[1] for v in named)
