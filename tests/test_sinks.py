"""Writers and what they write, read back."""

import json
import os

import pytest

from pyspark.sql import functions as F

from oracle import duck_rows, duckdb_connection, sf_dir, spark_rows
from groovebase.operators.rollup import merge_stored_rollups
from groovebase.plans import catalogue
from groovebase.plans.reports import top_labels_over_merged_rollup, write_report_over_merged_rollup
from groovebase.plans.rollups import MERGE_ROLLUPS_SQL, write_merged_rollup
from groovebase.runs import latest_run
from groovebase.sinks.text import check_output_path, write_label_text, write_report_json
from groovebase.sources.lines import read_lines
from groovebase.sources.rollups import parse_rollup_lines


def _read_text_file(folder, name):
    with open(os.path.join(folder, name), encoding="utf-8", newline="\n") as fh:
        return [x.rstrip("\n") for x in fh]


def _read_text(folder):
    return [line for name in sorted(os.listdir(folder)) if name.startswith("part-") for line in _read_text_file(folder, name)]


def test_label_text_marks_nulls(spark, scratch):
    labels = spark.createDataFrame([(1, "Alpha"), (5, None), (6, "")], "label_id int, label_name string")
    write_label_text(labels, f"{scratch}/labels")
    assert sorted(_read_text(f"{scratch}/labels")) == ["1\x01Alpha", "5\x01\\N", "6\x01"]


def test_report_json_order_and_nulls(spark, scratch):
    rows = [
        ("B", 1970, 1, 5, ["Rock"]),
        (None, 1980, 1, 2, []),
        ("A", 1980, 2, 2, ["Pop"]),
        ("C", 1970, 3, 1, None),
    ]
    report = spark.createDataFrame(rows, "label_name string, decade int, artists_count bigint, releases_count bigint, genres array<string>")
    write_report_json(report, f"{scratch}/report")
    parts = [n for n in os.listdir(f"{scratch}/report") if n.startswith("part-")]
    assert len(parts) == 1
    got = [json.loads(x) for x in _read_text(f"{scratch}/report")]
    assert [(r["label_name"], r["decade"], r["releases_count"]) for r in got] == [
        (None, 1980, 2), ("A", 1980, 2), ("C", 1970, 1), ("B", 1970, 5)
    ]
    assert got[2]["genres"] is None and "genres" in got[2]


def test_output_guard_on_uris():
    check_output_path("hdfs://nn/out/report", ["hdfs://nn/in/releases"])
    check_output_path("s3a://bucket/in/releases", ["hdfs://nn/in/releases"])
    with pytest.raises(ValueError):
        check_output_path("hdfs://nn/in/releases/report", ["hdfs://nn/in/releases"])
    with pytest.raises(ValueError):
        check_output_path("hdfs://nn/in", ["hdfs://nn/in/releases"])


def test_merged_rollup_text_reads_back_as_the_rollup(spark, scratch):
    folder = sf_dir("sf0.001")
    merged = write_merged_rollup(spark, folder, f"{scratch}/rollup")
    assert spark_rows(merged) == duck_rows(duckdb_connection(folder), MERGE_ROLLUPS_SQL, merged.columns)
    # A name that holds a tab shifts the fields behind it, as in the text it came from.
    safe = lambda rollup: spark_rows(rollup.where("coalesce(instr(artist_name, '\t'), 0) = 0"))
    back = merge_stored_rollups(parse_rollup_lines(read_lines(spark, f"{scratch}/rollup")))
    assert not safe(merged) - safe(back)
    for name in os.listdir(latest_run(spark, f"{scratch}/rollup").removeprefix("file:")):
        if name.startswith("part-"):
            keys = [tuple(line.split("\t")[:2]) for line in _read_text_file(latest_run(spark, f"{scratch}/rollup").removeprefix("file:"), name)]
            assert [tuple(map(int, key)) for key in keys] == sorted(tuple(map(int, key)) for key in keys)


def test_report_over_stored_and_new_releases_is_one_ordered_file(spark, scratch):
    report = write_report_over_merged_rollup(spark, sf_dir("sf0.001"), f"{scratch}/report")
    assert spark_rows(report) == spark_rows(top_labels_over_merged_rollup(spark, sf_dir("sf0.001")))
    lines = [json.loads(line) for line in _read_text(latest_run(spark, f"{scratch}/report").removeprefix("file:"))]
    assert len(lines) == report.count()
    order = [(-row["decade"], row["releases_count"]) for row in lines]
    assert order == sorted(order)


def test_a_failed_write_leaves_the_catalogue_table(spark, monkeypatch):
    before = spark_rows(catalogue.release_catalogue(spark, sf_dir("sf0.001"), "kept_catalogue"))
    broken = lambda lines: lines.select(F.raise_error(F.lit("stopped")).cast("string").alias("id"))
    with monkeypatch.context() as patch:
        patch.setattr(catalogue, "current_releases", broken)
        with pytest.raises(Exception, match="stopped"):
            catalogue.release_catalogue(spark, sf_dir("sf0.001"), "kept_catalogue")
    assert spark_rows(spark.table("kept_catalogue")) == before
    catalogue.release_catalogue(spark, sf_dir("sf0.001"), "kept_catalogue")
    assert spark_rows(spark.table("kept_catalogue")) == before
