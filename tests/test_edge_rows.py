"""Hand-derived edge cases for the release, label and rollup rules.

The rows below are made up for the tests; ``|`` in them stands for U+0001.
"""

import pytest
from pyspark.sql import functions as F

from conftest import line_table
from groovebase.operators.audit import audit_groups
from groovebase.operators.labels import dedupe_labels, label_name_conflicts
from groovebase.operators.report import top_labels
from groovebase.operators.rollup import rollup_artist_decades
from groovebase.plans.rollups import deduplicated_artist_decade_rollup
from groovebase.sources.labels import dropped_label_lines, parse_label_lines
from groovebase.sources.releases import accepted_releases, parse_release_lines, reject_release_lines

ACCEPTED = [
    "1|1|A|t|10|Ann|1|LP|Rock|s|UK|1971",
    "1|1|A|t|10|Ann|1|LP| Pop |s|UK|1979",
    "2|2|A|t|10|Anna|1|LP|Rock|s|UK|1975|",
    "3|3|A|t|11|Bob|1|LP|Jazz;Funk|s|UK|1970",
    "4|4|A|t|12|Cy|2|LP||s|UK|1972",
    "5|5|A|t|+12|Cy|2|LP|Rock\t|s|UK|1973",
    "6|6|A|t|13|Di|3|LP|Folk|s|UK|1974",
    "7|7|A|t|14|Ed|4|LP|Folk|s|UK|1974",
    "8|8|A|t|15|Flo|9|LP|Soul|s|UK|1976",
    "9|9|A|t|15|Flo|9|LP|Soul|s|UK|1977",
    "10|10|A|t|10|Ann|1|LP|Rock|s|UK|1980",
    "11|11|A|t|16|Gus|5|LP|Rock|s|UK|0",
    "12|12|A|t|１７|Hal|6|LP|Pop|s|UK|1999\r",
    "13|13|A|t|18|Ivy|7|LP|Pop|s|UK|-5",
]
REJECTED = [
    ("20|20|A|t|10|Ann|1|LP|Rock|s|UK|1971|x", "field_count"),
    ("21|21|A|t|10|Ann|1|LP|Rock|s|UK|", "field_count"),
    ("22|22|A", "field_count"),
    ("", "field_count"),
    ("23|23|A|t|10|Ann|1|LP|Rock|s|UK|1971-05-01", "bad_integer"),
    ("24|24|A|t| 10|Ann|1|LP|Rock|s|UK|1971", "bad_integer"),
    ("25|25|A|t|10|Ann|2147483648|LP|Rock|s|UK|1971", "bad_integer"),
    ("id|release_id|status|title|artist_id|artist_name|label_id|format|genre|style|country|release_date", "bad_integer"),
    ("26|26|A|t|10|Ann|1|LP|Rock|s|UK|1971\r\r", "bad_integer"),
]
LABELS = ["1|Zeta", "1|Alpha", '2|"Beta', "3|Gamma|extra", "4|Delta", "5|\\N", "5|Echo", "x|Bad", "6|", "7", " 8|Pad", "9|Nine\r"]


def _u(text):
    return text.replace("|", "\x01")


@pytest.fixture()
def releases(spark):
    return line_table(spark, [_u(t) for t in ACCEPTED] + [_u(t) for t, _ in REJECTED])


@pytest.fixture()
def labels(spark):
    return line_table(spark, [_u(t) for t in LABELS], path="datasource4/labels-00.txt")


def test_accepted_and_rejected_partition_the_input(releases):
    accepted = parse_release_lines(releases)
    rejected = reject_release_lines(releases)
    assert accepted.count() == len(ACCEPTED)
    reasons = {r.line: r.reason for r in rejected.collect()}
    assert reasons == {_u(t): reason for t, reason in REJECTED}
    assert accepted.join(rejected, ["path", "byte_pos"]).count() == 0


def test_typed_fields(releases):
    rows = {r.id: r for r in parse_release_lines(releases).collect()}
    assert rows["5"].artist_id == 12 and rows["5"].genre == "Rock\t"
    assert rows["12"].artist_id == 17 and rows["12"].release_date == 1999
    assert rows["4"].genre == ""


def test_rollup(releases):
    rollup = rollup_artist_decades(accepted_releases(releases))
    got = {(r.label_id, r.artist_id, r.decade): (r.albums_count, r.genres) for r in rollup.collect()}
    assert got == {
        (1, 10, 1970): (3, ["Pop", "Rock"]),
        (1, 10, 1980): (1, ["Rock"]),
        (1, 11, 1970): (1, ["Jazz;Funk"]),
        (2, 12, 1970): (2, ["", "Rock"]),
        (3, 13, 1970): (1, ["Folk"]),
        (4, 14, 1970): (1, ["Folk"]),
        (5, 16, 0): (1, ["Rock"]),
        (6, 17, 1990): (1, ["Pop"]),
        (7, 18, 0): (1, ["Pop"]),
        (9, 15, 1970): (2, ["Soul"]),
    }


def test_labels(labels):
    parsed = {r.byte_pos: (r.label_id, r.label_name) for r in parse_label_lines(labels).collect()}
    assert len(parsed) == len(LABELS)
    clean = {r.label_id: r.label_name for r in dedupe_labels(parse_label_lines(labels)).collect()}
    assert clean == {1: "Alpha", 2: '"Beta', 3: "Gamma", 4: "Delta", 5: None, 6: "", 7: None, 9: "Nine"}
    dropped = {r.line for r in dropped_label_lines(labels).collect()}
    assert dropped == {_u("x|Bad"), _u(" 8|Pad")}
    conflicts = {r.label_id: (r.names, r.has_null, r.kept) for r in label_name_conflicts(parse_label_lines(labels)).collect()}
    assert conflicts == {1: (["Alpha", "Zeta"], False, "Alpha"), 5: (["Echo"], True, None)}


def test_report(releases, labels):
    rollup = rollup_artist_decades(accepted_releases(releases))
    report = top_labels(rollup, dedupe_labels(parse_label_lines(labels)))
    got = sorted((r.decade, r.label_name or "", r.releases_count, r.artists_count, tuple(r.genres)) for r in report.collect())
    assert got == sorted(
        [
            (1980, "Alpha", 1, 1, ("Rock",)),
            (1970, "Alpha", 4, 2, ("Funk", "Jazz", "Pop", "Rock")),
            (1970, '"Beta', 2, 1, ("", "Rock")),
            (1970, "Nine", 2, 1, ("Soul",)),
            (1990, "", 1, 1, ("Pop",)),
            (0, "", 1, 1, ("Rock",)),
            (0, "", 1, 1, ("Pop",)),
        ]
    )


def test_audit_floors_and_keeps_raw_genres(releases):
    rows = accepted_releases(releases).select(
        "path", "byte_pos", "id", "label_id", "artist_id", "artist_name",
        F.col("decade_floored").alias("decade"), F.col("raw_genre").alias("genre"),
    )
    audit = {(r.label_id, r.artist_id, r.decade): r for r in audit_groups(rows, ["label_id", "artist_id", "decade"]).collect()}
    ann = audit[(1, 10, 1970)]
    assert ann.num_records == 2 and ann.unique_genres == ["Rock", " Pop "] and ann.artist_name == "Ann"
    assert (7, 18, -10) in audit


def test_smallest_years_stay_in_the_audit(spark, scratch):
    from conftest import line_table
    from groovebase.plans import audits

    line = "\x01".join(["1", "1", "A", "t", "10", "Ann", "1", "LP", "Rock", "s", "UK", "-2147483648"])
    line_table(spark, [line]).write.parquet(f"{scratch}/release_lines.parquet")
    audit = audits.artist_decade_audit(spark, scratch).collect()
    assert [(r.label_id, r.artist_id, r.decade, r.num_records) for r in audit] == [(1, 10, -2147483650, 1)]
    differ = audits.decade_rule_disagreements(spark, scratch).collect()
    assert [(r.decade_truncated, r.decade_floored) for r in differ] == [(-2147483640, None)]


def test_copies_of_a_line_count_once(spark, tmp_path):
    again = [ACCEPTED[0], ACCEPTED[0] + "|\r", ACCEPTED[1], ACCEPTED[4]]
    line_table(spark, [_u(t) for t in [*ACCEPTED, *again, REJECTED[0][0], REJECTED[0][0]]]).write.parquet(f"{tmp_path}/release_lines.parquet")
    rollup = deduplicated_artist_decade_rollup(spark, str(tmp_path))
    # Sets of genres are only built from different lines, not for every line.
    assert rollup._jdf.queryExecution().executedPlan().toString().count("ObjectHashAggregate") == 2
    once = rollup_artist_decades(accepted_releases(line_table(spark, [_u(t) for t in ACCEPTED])))
    assert sorted(rollup.collect()) == sorted(once.select(*rollup.columns).collect())
