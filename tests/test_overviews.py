"""The release sample, its CSV text and the title search, over made-up rows and the small tables."""

import math
import re
from collections import Counter, defaultdict
from itertools import product

from conftest import line_table
from oracle import sf_dir
from groovebase.plans.catalogue import current_releases
from groovebase.plans.overviews import catalogue_subtotals, draw_releases, release_sample, write_release_csv
from groovebase.plans.titles import PHRASES, search_titles, title_search, write_title_index
from groovebase.plans.workflow import run_csv_audit
from groovebase.sources.csv_sample import parse_release_csv
from groovebase.sources.lines import CatalogueTables, read_lines
from groovebase.sources.releases import RELEASE_FIELDS, parse_release_lines


def test_subtotals_count_an_artist_once_in_each(spark, scratch):
    # id, artist, label, format, country, year; the last three repeat an id, have no id and can't be read.
    releases = [
        ("1", 10, 1, "LP", "UK", 1971), ("2", 10, 1, "LP", "UK", 1975), ("3", 10, 1, "CD", "UK", 1975), ("4", 10, 1, "CD", "US", 1971),
        ("5", 10, 2, "LP", "UK", 1971), ("6", 11, 2, "LP", "", 1982), ("7", 11, 1, "", "UK", -5), ("8", 12, 1, "LP", "UK", 1979),
    ]
    lines = ["\x01".join([id, id, "A", "t", str(artist), "n", str(label), form, "g", "s", country, str(year)]) for id, artist, label, form, country, year in releases]
    odd = [lines[0], lines[1].replace("2\x012", "\x012", 1), "junk"]
    line_table(spark, lines + odd).write.parquet(f"{scratch}/release_lines.parquet")
    groups = defaultdict(list)
    for _, artist, label, form, country, year in releases:
        values = (label, country, form, int(year / 10) * 10)
        for chosen in product((True, False), repeat=4):
            groups[tuple(value if keep else None for value, keep in zip(values, chosen))].append(artist)
    result = catalogue_subtotals(spark, scratch)
    assert Counter(map(tuple, result.collect())) == Counter((*key, len(found), len(set(found))) for key, found in groups.items())


def test_subtotals_do_not_repeat_artists_for_every_choice(spark):
    plan = catalogue_subtotals(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    grown = [line for line in plan.splitlines() if "Generate inline(array(struct(choice" in line]
    assert len(grown) == 2 and not any("artist_id" in line for line in grown)


def test_sample_takes_some_of_each_group_whatever_the_order(spark):
    rows = [(str(k), k % 5, 1990) for k in range(2000)] + [("a", 7, 1990), ("b", 7, 2000)]
    releases = spark.createDataFrame(rows, "id string, label_id int, decade int")
    found = draw_releases(releases, ["label_id", "decade"], 3).collect()
    assert Counter((r.label_id, r.decade, r.releases) for r in found) == {**{(k, 1990, 400): 3 for k in range(5)}, (7, 1990, 1): 1, (7, 2000, 1): 1}
    again = draw_releases(releases.orderBy("id").repartition(7), ["label_id", "decade"], 3).collect()
    assert set(found) == set(again)
    # Fair: over many groups, early and late ids are drawn about equally often.
    many = spark.range(30_000).selectExpr("cast(id as string) as id", "cast(id % 1000 as int) as label_id", "1990 as decade")
    early = draw_releases(many, ["label_id", "decade"], 3).where("cast(id as int) < 15000").count()
    assert 1350 < early < 1650


def test_sampled_lines_are_read_back_from_csv(spark, scratch):
    fields = ["5", "5", "A", 'say "hi", \ttwo', "+12", " Ann,", "3", 'LP"', "Rock;Pop", "", "UK", "１９９０"]
    odd = ["7", "7", "A", "plain\rtext", "12", '"', "3", "LP", "", "", "", "1990"]
    lines = ["\x01".join(fields) + "\x01\r", "\x01".join(odd), "\x01".join(["6", *odd[1:]]), "junk"]
    table = line_table(spark, lines)
    write_release_csv(table, spark.createDataFrame([("5",), ("7",)], "id string"), f"{scratch}/csv")
    written = sorted(row.line for row in read_lines(spark, f"{scratch}/csv").collect())
    assert written == ['5,5,A,"say ""hi"", \ttwo",+12," Ann,",3,"LP""",Rock;Pop,,UK,１９９０,', '7,7,A,"plain\rtext",12,"""",3,LP,,,,1990,']
    read = parse_release_csv(read_lines(spark, f"{scratch}/csv")).orderBy("id").collect()
    assert [(row.title, row.artist_name, row.format) for row in read] == [('say "hi", \ttwo', " Ann,", 'LP"'), ("plain\rtext", '"', "LP")]


def test_sample_of_the_catalogue_can_be_audited(spark, scratch):
    folder = sf_dir("sf0.001")
    sample = release_sample(spark, folder, f"{scratch}/csv")
    drawn = {row.id for row in sample.collect()}
    lines = parse_release_lines(CatalogueTables(spark, folder).release_lines)
    groups = current_releases(CatalogueTables(spark, folder).release_lines).selectExpr("id", "label_id", "cast(year - year % 10 as int) as decade").collect()
    sizes = Counter((row.label_id, row.decade) for row in groups)
    assert Counter((r.label_id, r.decade, r.releases) for r in sample.collect()) == {(*key, n): min(n, 3) for key, n in sizes.items()}
    expected = Counter(tuple(str(value) for value in row) for row in lines.select("id", *RELEASE_FIELDS[5:6]).collect() if row.id in drawn)
    text = parse_release_csv(read_lines(spark, f"{scratch}/csv"))
    assert text.count() == sum(expected.values())
    files = run_csv_audit(spark, f"{scratch}/csv", f"{scratch}/groups", f"{scratch}/rejects").collect()
    assert sum(row.groups for row in files) > 0
    assert spark.read.parquet(f"{scratch}/rejects").count() == 0


def plain_search(titles, phrase):
    """Scores of all titles that share a word with the phrase."""
    words_of = lambda text: re.findall(r"[^\W_]+", text.lower())  # enough for texts without marks
    known = {title: words_of(title) for title in {t.lower() for t in titles} if words_of(title)}
    average = sum(map(len, known.values())) / len(known)
    scores = {}
    for title, words in known.items():
        for word in set(words_of(phrase)) & set(words):
            n, times = sum(word in other for other in known.values()), words.count(word)
            rarity = math.log(1 + (len(known) - n + 0.5) / (n + 0.5))
            gain = rarity * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * len(words) / average))
            scores[title] = scores.get(title, 0) + gain
    return scores


def test_search_ranks_like_scoring_every_title(spark, scratch):
    titles = ["Summer Night", "SUMMER NIGHT", "summer summer", "Night of the long night " + "x " * 50, "東京 2020", "東京", "...", "", "Winter", "a summer's night"]
    lines = ["\x01".join([str(k), "1", "A", title, "1", "n", "1", "LP", "g", "s", "UK", "1990"]) for k, title in enumerate(titles)]
    write_title_index(line_table(spark, lines), scratch)
    phrases = ["summer night", "Night night", "東京", "nothing here", "!!"]
    found = search_titles(spark, scratch, phrases, k=3).collect()
    for phrase in phrases:
        scores = plain_search(titles, phrase)
        rows = sorted((row.rank, row.title, row.score) for row in found if row.phrase == phrase)
        assert [rank for rank, _, _ in rows] == list(range(1, min(3, len(scores)) + 1))
        assert all(math.isclose(scores[title], score) for _, title, score in rows)
        assert [round(score, 9) for _, _, score in rows] == [round(s, 9) for s in sorted(scores.values(), reverse=True)[:3]]


def test_search_of_the_catalogue(spark):
    found = title_search(spark, sf_dir("sf0.001")).collect()
    assert {row.phrase for row in found} <= set(PHRASES) and max(Counter(row.phrase for row in found).values()) == 10
