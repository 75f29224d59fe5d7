"""The whole workflow over raw text folders: outputs, order, reruns and refused paths.

The text files are written by the test from made-up lines.
"""

import json
import os

import pytest

from groovebase.plans.workflow import _numbered_lines, run_release_report
from groovebase.sinks.text import check_output_path

RELEASES = [
    "1|1|A|t|10|Ann|1|LP|Rock|s|UK|1971",
    "2|2|A|t|10|Ann|1|LP|Jazz;Funk|s|UK|1975\r",
    "3|3|A|t|11|Bob|2|LP|Pop|s|UK|1982",
    "4|4|A|t|12|Cy|2|LP|Pop|s|UK|1983|",
    "5|5|A|t|13|Di|3|LP|Folk|s|UK|1984",
    "6|6|A|t|13|Di|3|LP|Folk|s|UK|1985",
    "7|7|A|t|14|Ed|9|LP|Soul|s|UK|1986",
    "bad line",
]
LABELS = ["1|One", "2|Two", "2|Alias", "3|\\N"]


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line.replace("|", "\x01") + "\n" for line in lines))


def _newest(folder):
    """The folder of the last run below an output folder."""
    return os.path.join(folder, max(os.listdir(folder)))


def _report_lines(folder):
    folder = _newest(folder)
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as fh:
        return [json.loads(x) for x in fh if x.strip()]


def test_workflow_on_text_folders(spark, scratch):
    releases, labels = os.path.join(scratch, "datasource1"), os.path.join(scratch, "datasource4")
    _write(releases, "part-0.txt", RELEASES[:4])
    _write(releases, "part-1.txt", RELEASES[4:])
    _write(labels, "labels-00.txt", LABELS)
    out = os.path.join(scratch, "out")
    args = dict(
        report_dir=f"{out}/report",
        labels_dir=f"{out}/labels",
        rollup_dir=f"{out}/rollup",
        input_format="text",
        validated_dir=f"{out}/validated",
    )
    first = run_release_report(spark, releases, labels, **args).collect()
    report = _report_lines(f"{out}/report")
    assert report == [
        {"label_name": None, "decade": 1980, "artists_count": 1, "releases_count": 2, "genres": ["Folk"]},
        {"label_name": "Alias", "decade": 1980, "artists_count": 2, "releases_count": 2, "genres": ["Pop"]},
        {"label_name": "One", "decade": 1970, "artists_count": 1, "releases_count": 2, "genres": ["Funk", "Jazz", "Rock"]},
    ]
    rollup_text = sorted(
        line.rstrip("\n")
        for name in os.listdir(_newest(f"{out}/rollup")) if name.startswith("part-")
        for line in open(os.path.join(_newest(f"{out}/rollup"), name), encoding="utf-8")
    )
    assert "1\t10\tAnn\t1970\t2\tJazz;Funk;Rock" in rollup_text and len(rollup_text) == 5
    assert spark.sql("SELECT count(*) AS n FROM json_output").collect()[0].n == 3
    from groovebase.sources.releases import read_validated

    rejected = read_validated(spark, _newest(f"{out}/validated"), "rejected").collect()
    assert [(r.line, r.reason) for r in rejected] == [("bad line", "field_count")]
    assert read_validated(spark, _newest(f"{out}/validated"), "accepted").count() == len(RELEASES) - 1
    second = run_release_report(spark, releases, labels, **args).collect()
    assert sorted(map(str, first)) == sorted(map(str, second))
    assert _report_lines(f"{out}/report") == report
    with open(os.path.join(releases, "part-0.txt"), encoding="utf-8") as fh:
        assert fh.read().count("\n") == 4


def test_outputs_may_not_overlap_inputs(scratch):
    inp = os.path.join(scratch, "in")
    for bad in (inp, os.path.join(inp, "x"), scratch):
        with pytest.raises(ValueError):
            check_output_path(bad, [inp])
    check_output_path(os.path.join(scratch, "out"), [inp])


def test_command_line_job(spark, scratch):
    from groovebase.__main__ import main
    from oracle import sf_dir

    out = os.path.join(scratch, "labels")
    assert main(["job", "dedupe_labels", sf_dir("sf0.001"), out, "--format", "json"]) == 0
    written = spark.read.json(_newest(out))
    assert set(written.columns) == {"label_id", "label_name"} and written.count() > 0


def test_text_lines_keep_file_order_across_splits(spark, scratch):
    from groovebase.sources.lines import read_text_folder

    folder = os.path.join(scratch, "text")
    _write(folder, "part-0.txt", [f"line {i:03d}" for i in range(200)])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        df = read_text_folder(spark, folder)
        assert df.rdd.getNumPartitions() > 4
        ordered = [r.line for r in df.orderBy("path", "line_order").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert ordered == [f"line {i:03d}" for i in range(200)]


def test_linked_and_overlapping_outputs_are_refused(spark, scratch):
    inp, link = os.path.join(scratch, "in"), os.path.join(scratch, "link")
    _write(inp, "part-0.txt", RELEASES)
    os.symlink(inp, link)
    with pytest.raises(ValueError):
        check_output_path(link, [inp])
    with pytest.raises(ValueError):
        run_release_report(spark, inp, inp + "-labels", report_dir=f"{scratch}/out", labels_dir=f"{scratch}/out/labels")
    assert not os.path.exists(f"{scratch}/out")


def test_missing_scheme_and_host_come_from_the_default_file_system():
    from groovebase.sinks.text import _normalize

    same = {_normalize(path, "hdfs://nn:8020") for path in ("/data/in", "hdfs:///data/in", "hdfs://nn:8020/data/in/")}
    assert same == {("hdfs://nn:8020", "/data/in")}


def test_rollup_job_feeds_report_job(spark, scratch):
    from groovebase.plans.workflow import run_report_job, run_rollup_job

    _write(f"{scratch}/releases", "part-0.txt", RELEASES)
    _write(f"{scratch}/labels", "labels.txt", LABELS)
    for _ in range(2):  # the second run's output counts, not both
        run_rollup_job(spark, f"{scratch}/releases", f"{scratch}/rollup")
        report = run_report_job(spark, f"{scratch}/rollup", f"{scratch}/labels", f"{scratch}/report")
    rows = {(r.decade, r.label_name): (r.releases_count, r.artists_count, r.genres) for r in report.collect()}
    assert rows[(1970, "One")] == (2, 1, ["Funk", "Jazz", "Rock"])
    assert (2, 2, ["Pop"]) in (rows.get((1980, "Two")), rows.get((1980, "Alias")))
    assert len(_report_lines(f"{scratch}/report")) == report.count()


def test_reruns_remove_nothing_and_skip_incomplete_runs(spark, scratch):
    from groovebase.plans.workflow import run_rollup_job
    from groovebase.runs import latest_run, new_run

    _write(f"{scratch}/releases", "part-0.txt", RELEASES)
    for _ in range(2):
        run_rollup_job(spark, f"{scratch}/releases", f"{scratch}/rollup")
    complete = latest_run(spark, f"{scratch}/rollup")
    _write(new_run(f"{scratch}/rollup"), "part-0.txt", ["half a run"])
    assert len(os.listdir(f"{scratch}/rollup")) == 3
    assert latest_run(spark, f"{scratch}/rollup") == complete
    assert latest_run(spark, f"{scratch}/releases") == f"{scratch}/releases"


def test_forgetting_a_table_keeps_its_files(spark, scratch):
    from groovebase.sinks.text import forget_table

    name = f"kept_{os.path.basename(scratch).replace('-', '_')}"
    spark.range(3).write.option("path", f"{scratch}/{name}").saveAsTable(name)
    forget_table(spark, name)
    assert not spark.catalog.tableExists(name) and spark.read.parquet(f"{scratch}/{name}").count() == 3


def test_command_line_steps(spark, scratch):
    from groovebase.__main__ import main

    _write(f"{scratch}/releases", "part-0.txt", RELEASES)
    _write(f"{scratch}/labels", "labels.txt", LABELS)
    assert main(["rollup", f"{scratch}/releases", f"{scratch}/rollup"]) == 0
    assert main(["report", f"{scratch}/rollup", f"{scratch}/labels", f"{scratch}/report"]) == 0
    assert [row["decade"] for row in _report_lines(f"{scratch}/report")] == [1980, 1980, 1970]


def test_lines_are_numbered_across_splits_without_sorting_them(spark, scratch):
    # Empty lines, equal lines and lines longer than a split.
    texts = {"a": ["", *(str(k % 7) * (k % 90) for k in range(900)), "x" * 5000, "end"], "b": ["one"], "c": ["same"] * 500}
    for name, lines in texts.items():
        with open(f"{scratch}/{name}.txt", "w") as file:
            file.write("".join(f"{line}\n" for line in lines))
    sizes = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1"}
    kept = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        numbered = _numbered_lines(spark, scratch)
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        found = sorted((row.file[-5], row.line_no, row.line) for row in numbered.collect())
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
    assert found == [(name, number, line) for name, lines in texts.items() for number, line in enumerate(lines, 1)]
    assert "Window" not in plan and "Sort" not in plan
