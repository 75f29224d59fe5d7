"""Property tests: the column expressions against plain-Python statements of the same rules.

Inputs are random strings made up by the test generator.
"""

import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import line_table
from csv_rule import py_csv
from groovebase.functions.text import CONTROL_AND_SPACE, strict_int, trim_genre
from groovebase.sources.csv_sample import NULL_MARKERS, csv_rejected_lines, parse_release_csv
from groovebase.sources.releases import classify_release_lines

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

DIGITS = "0123456789０１２３٤٥𝟏"
INT_TEXT = st.text(alphabet=DIGITS + "+- \t.x", max_size=12) | st.integers(-(2**33), 2**33).map(str)


def py_strict_int(text):
    if text is None or not re.fullmatch(r"[+-]?\d+", text):
        return None
    value = int("".join(str(unicodedata.decimal(c)) if c.isdigit() else c for c in text))
    return value if -(2**31) <= value < 2**31 else None


@SETTINGS
@given(st.lists(INT_TEXT, min_size=1, max_size=200))
def test_strict_int_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(strict_int("t").alias("v")).collect()]
    assert got == [py_strict_int(t) for t in texts]


@SETTINGS
@given(st.lists(st.text(alphabet=" \t\r\x00\x01\xa0aB;", max_size=8), min_size=1, max_size=200))
def test_trim_genre_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(trim_genre("t").alias("v")).collect()]
    assert got == [t.strip(CONTROL_AND_SPACE) for t in texts]


def py_reason(line):
    core = line[:-1] if line.endswith("\r") else line
    fields = core.rstrip("\x01").split("\x01")
    if len(fields) != 12:
        return "field_count"
    if any(py_strict_int(fields[i]) is None for i in (4, 6, 11)):
        return "bad_integer"
    return None


FIELD = st.sampled_from(["", "1", "+7", " 3", "１２", "x", "1999", "-5", "2147483648", "a;b"])


@SETTINGS
@given(st.lists(st.lists(FIELD, min_size=10, max_size=14).map(lambda f: "\x01".join(f)) | st.just(""), min_size=1, max_size=100),
       st.lists(st.sampled_from(["", "\r", "\x01", "\x01\r", "\r\r"]), min_size=100, max_size=100))
def test_release_reasons_match_python(spark, lines, endings):
    texts = [line + end for line, end in zip(lines, endings)]
    got = [r.reason for r in classify_release_lines(line_table(spark, texts)).orderBy("byte_pos").collect()]
    assert got == [py_reason(t) for t in texts]


CSV_PIECE = st.sampled_from(["a", "", "NA", '"x,y"', '"q""q"', '"open', "1", "-2", " 3"])


@SETTINGS
@given(st.lists(st.lists(CSV_PIECE, min_size=1, max_size=15).map(",".join), min_size=1, max_size=60))
def test_csv_matches_python(spark, lines):
    lines = [x for x in lines if x]
    if not lines:
        return
    df = line_table(spark, lines, path="sample/test0.csv")
    rejected = {r.byte_pos: r.reason for r in csv_rejected_lines(df).collect()}
    parsed = {r.byte_pos: r for r in parse_release_csv(df).collect()}
    pos = 0
    for line in lines:
        reason, fields = py_csv(line)
        if reason:
            assert rejected.get(pos) == reason, line
        else:
            assert pos in parsed and pos not in rejected, line
            row = parsed[pos]
            title = fields[3] if len(fields) > 3 else None
            expected = None if title is None or title == "" or title in NULL_MARKERS else title
            assert row.title == expected, line
            first = fields[0]
            want_id = int(first) if re.fullmatch(r"[+-]?[0-9]+", first) else None
            assert row.id == want_id, line
        pos += len(line.encode("utf-8")) + 1
