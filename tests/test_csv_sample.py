"""CSV sample reading: quoting, missing-value markers and lines set aside.

The rows are made up for the tests.
"""

from conftest import line_table
from groovebase.operators.audit import audit_groups, csv_audit_rows, name_lookup
from groovebase.operators.ranking import rows_at_max
from groovebase.sources.csv_sample import csv_artist_name_markers, csv_rejected_lines, parse_release_csv

LINES = [
    '1,10,A,"Title, with comma",100,Ann,7,"Vinyl, 7""",Rock,s,UK,1971,',
    "1,10,A,T,100,Ann,7,CD, Pop ,s,UK,1975,",
    "2,11,A,T,100,NA,7,CD,,s,UK,1979",
    "3,12,A,T,101,Bob,7,CD,Jazz,s,UK,-5,,junk",
    '4,13,A,"unclosed,101,Bob,7,CD,Jazz,s,UK,1980,',
    "",
    "x,14,A,T,102,Cy,8,CD,Folk,s,UK,1981,",
    "5,15,A,T,102,Cy,,CD,Folk,s,UK,1981,",
    '6,16,A,"""Live""",103,N/A,8,CD,Soul,s,UK,1990,',
]


def test_parse_and_reject(spark):
    df = line_table(spark, LINES, path="sample/test0.csv")
    parsed = {r.byte_pos: r for r in parse_release_csv(df).collect()}
    rejected = {r.line: r.reason for r in csv_rejected_lines(df).collect()}
    assert rejected == {LINES[3]: "too_many_fields", LINES[4]: "unclosed_quote"}
    assert len(parsed) == len(LINES) - 3
    first = parsed[0]
    assert first.title == "Title, with comma" and first.format == 'Vinyl, 7"' and first.extra is None
    rows = sorted(parsed.values(), key=lambda r: r.byte_pos)
    assert rows[1].genre == " Pop "
    assert rows[2].artist_name is None and rows[2].genre is None and rows[2].extra is None
    assert rows[3].id is None and rows[3].label_id == 8
    assert rows[4].label_id is None
    assert rows[5].title == '"Live"'
    markers = sorted(r.raw_name for r in csv_artist_name_markers(df).collect())
    assert markers == ["N/A", "NA"]


def test_csv_audit(spark):
    df = line_table(spark, LINES, path="sample/test0.csv")
    audit = audit_groups(csv_audit_rows(parse_release_csv(df)), ["label_id", "artist_id", "decade"])
    got = {(r.label_id, r.artist_id, r.decade): (r.artist_name, r.num_records, r.unique_genres) for r in audit.collect()}
    assert got == {
        (7, 100, 1970): ("Ann", 2, ["Rock", " Pop ", None]),
        (8, 102, 1980): ("Cy", 0, ["Folk"]),
        (8, 103, 1990): (None, 1, ["Soul"]),
    }
    busiest = {(r.label_id, r.artist_id) for r in rows_at_max(audit, "num_records").collect()}
    assert busiest == {(7, 100)}
    lookup = name_lookup(audit, "Ann").collect()[0]
    assert (lookup.groups, lookup.releases) == (1, 2)
    none = name_lookup(audit, "Nobody").collect()[0]
    assert (none.groups, none.releases) == (0, 0)


def test_long_and_continued_quoted_fields(spark):
    from conftest import line_table
    from groovebase.sources.csv_sample import parse_release_csv

    long = "x" * 1_000_000
    lines = line_table(spark, [f'1,2,A,"{long}",3', '1,2,A,"ab"cd,3', '1,2,A,"a""b,c",3'])
    titles = [row.title for row in parse_release_csv(lines).orderBy("byte_pos").select("title").collect()]
    assert titles == [long, "abcd", 'a"b,c']
