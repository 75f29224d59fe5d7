"""Search the catalogue's titles by phrases, through an inverted index in two tables.

``titles`` holds each different title once, ``postings`` one row per title and
word. Postings are ordered by word over all files, so a search reads only the
parts of the files that hold its words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.operators.ranking import top_k_per_group
from groovebase.session import work_folder
from groovebase.sources.lines import CatalogueTables
from groovebase.sources.releases import parse_release_lines

PHRASES = ("summer night", "greatest hits live", "songs of love", "über alles", "東京")

# Weights of the ranking: how soon further occurrences of a word stop counting, and how much long titles lose.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def words_of(text: str) -> Column:
    """Runs of letters, marks and decimal digits."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def write_title_index(lines: DataFrame, folder: str) -> None:
    """Index the different titles of accepted lines, in lower case, in new folders below ``folder``."""
    titles = parse_release_lines(lines).select(F.lower("title").alias("title")).distinct().withColumn("found", words_of("title")).where("size(found) > 0")
    # A title of many words would repeat itself in each posting, so postings name it by a digest.
    keyed = titles.select(F.unhex(F.md5("title")).alias("title_id"), "title", F.size("found").alias("words"), "found")
    keyed.drop("found").write.parquet(f"{folder}/titles")
    single = keyed.select("title_id", "words", F.explode("found").alias("word"))
    postings = single.groupBy("word", "title_id", "words").agg(F.count(F.lit(1)).alias("times"))
    postings.repartitionByRange("word", "title_id").sortWithinPartitions("word").write.parquet(f"{folder}/postings")


def search_titles(spark: SparkSession, folder: str, phrases: Sequence[str], k: int = 10) -> DataFrame:
    """``phrase, rank, title, score``: the ``k`` titles that fit each phrase best.

    A title gains by each different word it shares with the phrase, more by rare
    words and by words that make up more of it. Titles without a shared word are
    not returned.
    """
    given = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
    asked = given.select("phrase", F.explode(F.array_distinct(words_of(F.lower("phrase")))).alias("word"))
    wanted = sorted({row.word for row in asked.collect()})
    titles = spark.read.schema("title_id binary, title string, words int").parquet(f"{folder}/titles")
    about = titles.agg(F.count(F.lit(1)).alias("n"), F.avg("words").alias("words")).first()
    postings = spark.read.schema("word string, title_id binary, words int, times bigint").parquet(f"{folder}/postings")
    found = postings.where(F.col("word").isin(wanted))
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    rarity = F.log(1 + (about.n - F.col("with_word") + 0.5) / (F.col("with_word") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("words") / F.lit(about.words))
    gain = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + damping)
    scores = found.join(asked.join(spread, "word"), "word").groupBy("phrase", "title_id").agg(F.sum(gain).alias("score"))
    best = top_k_per_group(scores, ["phrase"], [F.desc("score"), F.col("title_id")], k, "rank")
    return best.join(titles, "title_id").select("phrase", "rank", "title", "score")


def title_search(spark: SparkSession, data_dir: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Index the catalogue's titles under the session's checkpoint folder and search them."""
    folder = work_folder(spark, "title-index")
    write_title_index(CatalogueTables(spark, data_dir).release_lines, folder)
    return search_titles(spark, folder, phrases)
