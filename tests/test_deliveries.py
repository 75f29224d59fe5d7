"""Delivery checks on made-up files: late files and per-file ingest counts."""

import datetime as dt

from groovebase.plans import ingest


def _write(spark, folder, rows):
    spark.createDataFrame(rows, "path string, byte_pos bigint, arrived timestamp, line string").write.parquet(
        f"{folder}/release_lines.parquet"
    )


def test_late_files(spark, scratch):
    rows = [
        ("datasource1/batch=2026-10-01/a.txt", 0, dt.datetime(2026, 10, 5), "x"),
        ("datasource1/batch=2026-13-45/b.txt", 0, dt.datetime(2026, 10, 1), "y"),
        ("datasource1/batch=2026-10-03/c.txt", 0, dt.datetime(2026, 10, 2), "z"),
        ("datasource1/batch=2026-10-03/c.txt", 2, dt.datetime(2026, 10, 2), "z2"),
        ("datasource1/batch=2026-10-04/e.txt", 0, dt.datetime(2026, 10, 9), "v"),
        ("other/d.txt", 0, dt.datetime(2026, 9, 1), "w"),
    ]
    _write(spark, scratch, rows)
    late = {r.path: (r.lines, r.first_later) for r in ingest.late_release_files(spark, scratch).collect()}
    assert late == {"datasource1/batch=2026-10-01/a.txt": (1, dt.datetime(2026, 10, 2))}


def test_file_ingest_summary(spark, scratch):
    sep = "\x01"
    good = sep.join(["1", "1", "A", "t", "10", "Ann", "1", "LP", "Rock", "s", "UK", "1971"])
    rows = [
        ("f1", 0, dt.datetime(2026, 10, 1), good),
        ("f1", 40, dt.datetime(2026, 10, 1), ""),
        ("f1", 41, dt.datetime(2026, 10, 1), good.replace("1971", "x")),
        ("f2", 0, dt.datetime(2026, 10, 2), good + "\r"),
    ]
    _write(spark, scratch, rows)
    got = {r.path: (r.lines, r.accepted, r.field_count_rejects, r.bad_integer_rejects) for r in ingest.file_ingest_summary(spark, scratch).collect()}
    assert got == {"f1": (3, 1, 1, 1), "f2": (1, 1, 0, 0)}
