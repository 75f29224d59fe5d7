"""Streaming ingest: files landing one by one, stops and restarts, late files.

The release lines are made up for the test.
"""

import os

from conftest import line_table
from oracle import spark_rows
from groovebase.operators.rollup import rollup_artist_decades
from groovebase.sources.releases import accepted_releases, reject_release_lines

FILES = [
    ["1|1|A|t|10|Ann|1|LP|Rock|s|UK|1971", "2|2|A|t|10|Ann|1|LP|Pop|s|UK|1975", "junk"],
    ["3|3|A|t|11|Bob|2|LP|Jazz|s|UK|1982", "1|1|A|t|10|Ann|1|LP|Rock|s|UK|1971", ""],
    ["4|4|A|t|12|Cy|2|LP|Pop|s|UK|-5", "5|5|A|t| 13|Di|3|LP|Folk|s|UK|1984"],
]


def _table(spark, i, lines):
    return line_table(spark, [x.replace("|", "\x01") for x in lines], path=f"datasource1/batch=2026-10-0{3 - i}/part-{i}.txt")


def test_report_over_batches_merges_only_leading_labels(spark):
    from groovebase.operators.report import top_labels, top_labels_of_parts
    from groovebase.operators.rollup import merge_rollups, rollup_parts

    # Lines of each label in a batch; 6 is unknown, 4 and 5 tie, and artists and genres repeat across batches.
    sizes = {1: 1, 2: 2, 3: 3, 4: 5, 5: 5, 6: 6}
    lines = lambda batch: [
        f"{i}|{i}|A|t|{i % 2 + batch}|Ann {batch}|{label}|LP|{('Rock', 'Pop;Folk')[i % 2]}|s|UK|{year}"
        for year in (1971, 1985) for label, size in sizes.items() for i in range(size)
    ]
    batches = [accepted_releases(_table(spark, batch, lines(batch))) for batch in range(2)]
    labels = spark.createDataFrame([(n, f"L{n}") for n in range(1, 6)], "label_id int, label_name string")
    parts = rollup_parts(batches[0]).unionByName(rollup_parts(batches[1]))
    whole = rollup_artist_decades(batches[0].unionByName(batches[1]))
    assert spark_rows(merge_rollups(parts)) == spark_rows(whole)
    report = top_labels_of_parts(parts, labels)
    assert spark_rows(report) == spark_rows(top_labels(whole, labels))
    found = {(r.label_name, r.decade): (r.artists_count, r.releases_count, r.genres) for r in report.collect()}
    genres = ["Folk", "Pop", "Rock"]
    assert found == {(f"L{n}", d): (3, 2 * sizes[n], genres) for n in (3, 4, 5) for d in (1970, 1980)}
    # Counting a batch needs neither a sort nor sets of genres.
    plan = rollup_parts(batches[0])._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "Sort" not in plan
