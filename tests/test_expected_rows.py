"""Jobs over a few made-up lines, against rows worked out by hand.

The first release file is late: it landed after the file of a later batch.
"""

import datetime as dt

import pytest

from conftest import line_table
from groovebase.plans import audits, catalogue, profiles, reports
from groovebase.runs import latest_run

CHOIR = audits.DEFAULT_ARTIST
LATE = [
    f"1|1|A|Blue  Moon|10|{CHOIR}|1|LP|Rock|s|UK|1971",
    f"1|1|A|Blue  Moon|10|{CHOIR}|1|LP| Jazz|s|UK|1971",
    "2|2|A|blue moon |10|Ann|2|LP|Rock||UK|1985",
]
TIMELY = [
    LATE[0],
    "3|3|A|Sun|11|Bob|1|LP|Pop|s|UK|-5",
    "4|4|A|SUN|11|Bob|2|LP|Pop|s|UK|1985",
    "junk",
    "5|5|A|Own|12|Cy|9|CD|Folk|s|US|1985",
]

EXPECTED = [
    (audits.reconcile_rollups, [(1, 10, 1970, 3, 1), (1, 11, 0, 1, None), (1, 11, -10, None, 1)]),
    (audits.artist_lookup_compare, [(CHOIR, 1, 3, 1, 1)]),
    (catalogue.late_file_corrections, [(1, 10, 1970, 1, 3, ["Jazz"]), (2, 10, 1980, 0, 1, ["Rock"])]),
    (
        catalogue.release_catalogue,
        [
            ("1", "A", "Blue  Moon", 10, CHOIR, 1, "LP", "UK", 1971, ["Jazz", "Rock"], ["s"], 3, False),
            ("2", "A", "blue moon ", 10, "Ann", 2, "LP", "UK", 1985, ["Rock"], [], 1, False),
            ("3", "A", "Sun", 11, "Bob", 1, "LP", "UK", -5, ["Pop"], ["s"], 1, False),
            ("4", "A", "SUN", 11, "Bob", 2, "LP", "UK", 1985, ["Pop"], ["s"], 1, False),
            ("5", "A", "Own", 12, "Cy", 9, "CD", "US", 1985, ["Folk"], ["s"], 1, False),
        ],
    ),
    (catalogue.label_roster_changes, [(1, 1970, 1, 1, 0, 0), (1, 0, 1, 1, 0, 0), (2, 1980, 2, 0, 0, 2), (9, 1980, 1, 1, 0, 0)]),
    (catalogue.reissued_titles, [(10, "blue moon", 2, [1, 2], 1971, 1985), (11, "sun", 2, [1, 2], -5, 1985)]),
    (catalogue.genre_pairs, [("Jazz", "Rock", 1, 0.5)]),
    (
        catalogue.report_changes,
        [
            (1980, 1, "One", 5, 5, 1, 1, "same"),
            (1980, 2, "Two", None, 2, None, 2, "entered"),
            (1970, 1, "One", None, 3, None, 1, "entered"),
            (0, 1, "One", None, 1, None, 1, "entered"),
        ],
    ),
    (profiles.decade_summary, [(1970, 3, 1, 1, 1, 2), (1980, 3, 3, 2, 3, 3), (0, 1, 1, 1, 1, 1)]),
    (profiles.label_totals, [(1, 4, 2, 2, 2, 0, 1970), (2, 2, 2, 2, 1, 1980, 1980), (9, 1, 1, 1, 1, 1980, 1980)]),
    (profiles.artist_career_span, [(10, 1970, 1980, 2, 2, 4), (11, 0, 1980, 2, 2, 2), (12, 1980, 1980, 1, 1, 1)]),
    (reports.label_share_of_decade, [(1, 1970, 3, 3, 1.0), (1, 0, 1, 1, 1.0), (2, 1980, 2, 3, 2 / 3)]),
    (reports.label_coverage_by_decade, [(1970, 3, 3, 0, 1.0), (0, 1, 1, 0, 1.0), (1980, 3, 2, 1, 2 / 3)]),
    (reports.unknown_label_releases, [(9, 1, 1, 1980, 1980)]),
    (reports.top_labels_from_stored_rollup, [("One", 1980, 1, 5, ["Rock"])]),
    (
        reports.top_labels_report,
        [("One", 1970, 1, 3, ["Jazz", "Rock"]), ("One", 0, 1, 1, ["Pop"]), ("Two", 1980, 2, 2, ["Pop", "Rock"])],
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalogue"))
    split = lambda lines: [line.replace("|", "\x01") for line in lines]
    late = line_table(spark, split(LATE), "datasource1/batch=2026-10-01/a.txt", dt.datetime(2026, 10, 5))
    timely = line_table(spark, split(TIMELY), "datasource1/batch=2026-10-02/b.txt", dt.datetime(2026, 10, 3))
    late.unionByName(timely).write.parquet(f"{folder}/release_lines.parquet")
    line_table(spark, split(["1|One", "2|Two"]), "datasource4/a.txt").write.parquet(f"{folder}/label_lines.parquet")
    line_table(spark, ["1\t10\tAnn\t1980\t5\tRock"], "output_mr/a").write.parquet(f"{folder}/rollup_lines.parquet")
    return folder


@pytest.mark.parametrize("job,rows", EXPECTED, ids=[job.__name__ for job, _ in EXPECTED])
def test_rows_worked_out_by_hand(spark, folder, job, rows):
    assert sorted(map(repr, map(tuple, job(spark, folder).collect()))) == sorted(map(repr, rows))


def test_audit_of_csv_files(spark, scratch):
    import os

    from groovebase.plans.workflow import run_csv_audit

    os.makedirs(f"{scratch}/csv")
    record = '{},1,A,t,{},"{}",1,LP,Rock,s,UK,1971,'.format
    files = {"a": [record(1, 10, "Ann"), record(2, 10, "Bob"), record(1, 11, "Bob"), '1,"open'], "b": ["NA,NA"]}
    for name, lines in files.items():
        with open(f"{scratch}/csv/{name}.csv", "w", encoding="utf-8") as out:
            out.write("".join(f"{line}\n" for line in lines))
    for _ in range(2):  # the second run's tables count, not both
        rows = run_csv_audit(spark, f"{scratch}/csv", f"{scratch}/groups", f"{scratch}/rejects", name="Bob").collect()
    assert {r.path[-5:]: tuple(r)[1:] for r in rows} == {"a.csv": (2, 2, 1, 1, 1), "b.csv": (0, None, 0, 0, 0)}
    assert [(r.line, r.reason) for r in spark.read.parquet(latest_run(spark, f"{scratch}/rejects")).collect()] == [('1,"open', "unclosed_quote")]
