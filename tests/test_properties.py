"""Properties that hold whatever the data: partitioning, merging, and sketches."""

from pyspark.sql import functions as F

from oracle import sf_dir, spark_rows
from groovebase.operators.rollup import ROLLUP_COLUMNS, merge_rollups, rollup_artist_decades
from groovebase.plans import sketches
from groovebase.sources.lines import CatalogueTables
from groovebase.sources.releases import accepted_releases


def test_rollup_does_not_depend_on_partitioning(spark):
    lines = CatalogueTables(spark, sf_dir("sf0.001")).release_lines
    one = rollup_artist_decades(accepted_releases(lines.coalesce(1)))
    many = rollup_artist_decades(accepted_releases(lines.repartition(7)))
    assert spark_rows(one) == spark_rows(many)


def test_merging_split_rollups_equals_the_whole(spark):
    lines = CatalogueTables(spark, sf_dir("sf0.001")).release_lines
    whole = rollup_artist_decades(accepted_releases(lines)).select(*ROLLUP_COLUMNS)
    a = rollup_artist_decades(accepted_releases(lines.where(F.col("byte_pos") % 2 == 0))).select(*ROLLUP_COLUMNS)
    b = rollup_artist_decades(accepted_releases(lines.where(F.col("byte_pos") % 2 == 1))).select(*ROLLUP_COLUMNS)
    assert spark_rows(merge_rollups(a, b)) == spark_rows(whole)
    assert spark_rows(merge_rollups(merge_rollups(a), b)) == spark_rows(whole)


def test_sketches_stay_within_five_percent(spark):
    folder = sf_dir("sf0.01")
    accepted = accepted_releases(CatalogueTables(spark, folder).release_lines)
    exact = accepted.groupBy("label_id", "decade").agg(F.count_distinct("artist_id").alias("exact"), F.count("*").alias("n"))
    approx = sketches.approx_label_decade_artists(spark, folder)
    joined = approx.join(exact, ["label_id", "decade"], "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("artists_estimate").isNull()).count() == 0
    assert joined.where(F.abs(F.col("artists_estimate") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    assert joined.where(F.col("lines") != F.col("n")).count() == 0
    exact_ids = accepted.groupBy("label_id").agg(F.count_distinct("id").alias("exact"))
    est = sketches.approx_label_distinct_releases(spark, folder).join(exact_ids, "label_id", "full_outer")
    assert est.where(F.abs(F.col("releases_estimate") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    assert est.where(F.col("releases_estimate").isNull() | (F.col("releases_estimate") < 1)).count() == 0


def test_heavy_hitters_bounds(spark):
    folder = sf_dir("sf0.01")
    accepted = accepted_releases(CatalogueTables(spark, folder).release_lines)
    total = accepted.count()
    counts = {r.label_id: r["count"] for r in accepted.groupBy("label_id").count().collect()}
    got = {r.label_id: r.lines_estimate for r in sketches.heavy_hitter_labels(spark, folder).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.009 * total and abs(v - counts[k]) <= 0.001 * total for k, v in got.items())


def test_release_files_are_counted_once(spark, scratch):
    from groovebase.sinks.rollup_store import add_release_files, add_rollup_text, read_rollup

    tables = CatalogueTables(spark, sf_dir("sf0.001"))
    store = f"{scratch}/store"
    total = lambda: read_rollup(spark, store).agg(F.sum("albums_count")).first()[0]
    assert read_rollup(spark, store).count() == 0
    add_rollup_text(tables.rollup_lines, store)
    before = total()
    paths = sorted(row.path for row in tables.release_lines.select("path").distinct().collect())
    accepted = accepted_releases(tables.release_lines).count()
    add_release_files(tables.release_lines.where(F.col("path") < paths[len(paths) // 2]), store)
    assert before < total() < before + accepted
    add_release_files(tables.release_lines, store)
    once = spark_rows(read_rollup(spark, store))
    assert total() == before + accepted
    # A run that stopped while it wrote.
    spark.createDataFrame([(1,)], "label_id int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/written=99990101T000000000000-stopped/part=rollup")
    add_release_files(tables.release_lines, store)
    assert spark_rows(read_rollup(spark, store)) == once


def test_hot_label_holding_a_third_of_the_lines(spark):
    """Made-up lines where one label holds a third of everything; results match plain counting."""
    from collections import Counter, defaultdict

    from conftest import line_table
    from groovebase.operators.labels import dedupe_labels
    from groovebase.operators.report import top_labels
    from groovebase.sources.labels import parse_label_lines

    lines, counts, genres = [], Counter(), defaultdict(set)
    for i in range(3000):
        label = 7 if i % 3 == 0 else 100 + i % 50
        artist, year, genre = i % 97, 1950 + i % 70, ["Rock", "Pop", "Jazz;Funk"][i % 3]
        fields = [str(i), str(i), "A", "t", str(artist), f"Artist {artist}", str(label), "LP", genre, "s", "UK", str(year)]
        lines.append("\x01".join(fields))
        key = (label, artist, year - year % 10)
        counts[key] += 1
        genres[key].add(genre)
    df = line_table(spark, lines)
    rollup = rollup_artist_decades(accepted_releases(df))
    got = {(r.label_id, r.artist_id, r.decade): (r.albums_count, r.genres) for r in rollup.collect()}
    assert got == {k: (n, sorted(genres[k])) for k, n in counts.items()}
    labels = parse_label_lines(line_table(spark, [f"{n}\x01L{n}" for n in [7, *range(100, 150)]], path="labels.txt"))
    report = top_labels(rollup, dedupe_labels(labels)).collect()
    hot = [r for r in report if r.label_name == "L7"]
    per_decade = Counter()
    for (label, _, decade), n in counts.items():
        if label == 7:
            per_decade[decade] += n
    assert {r.decade: r.releases_count for r in hot} == dict(per_decade)
