"""Artist identity groups: artist ids linked, directly or through chains, by sharing an exact name.

Connected components of the graph whose nodes are artist ids and whose edges
join ids that carry the same name. The graph is kept bipartite (id - name)
and never expanded into all pairs of ids sharing a name: each round, every
name takes the smallest group id among its artists, every artist the smallest
among its names, and then every artist jumps to its group's own group id
(pointer jumping), which shortens long chains to logarithmically many rounds.
Each round is two joins and two grouped aggregations over the distinct
(name, id) pairs; lineage is cut with ``checkpoint()`` in the session's
checkpoint folder, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.plans.sql_common import LABELS_CTE, RELEASES_CTE, with_ctes
from groovebase.session import checkpoint_root
from groovebase.sources.labels import parse_label_lines
from groovebase.sources.lines import CatalogueTables
from groovebase.sources.releases import accepted_releases


def connected_groups(pairs: DataFrame, node: str = "artist_id", link: str = "artist_name") -> DataFrame:
    """``node, group_id, group_size`` for the components of nodes linked through shared ``link`` values.

    ``group_id`` is the smallest node of the component.
    """
    spark = pairs.sparkSession
    checkpoint_root(spark)
    edges = pairs.select(node, link).distinct().checkpoint()
    groups = edges.select(node).distinct().withColumn("group_id", F.col(node)).checkpoint()
    while True:
        per_link = edges.join(groups, node).groupBy(link).agg(F.min("group_id").alias("_g"))
        propagated = edges.join(per_link, link).groupBy(node).agg(F.min("_g").alias("group_id"))
        parent = propagated.select(F.col(node).alias("_parent"), F.col("group_id").alias("_pg"))
        jumped = propagated.join(parent, propagated["group_id"] == parent["_parent"], "left").select(
            node, F.least(F.col("group_id"), F.coalesce(F.col("_pg"), F.col("group_id"))).alias("group_id")
        ).checkpoint()
        changed = (
            jumped.join(groups.withColumnRenamed("group_id", "_old"), node)
            .where(F.col("group_id") != F.col("_old"))
            .count()
        )
        groups = jumped
        if changed == 0:
            break
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(node, "group_id", "group_size")


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist id of accepted lines: its identity group (smallest linked id) and the group's size."""
    accepted = accepted_releases(CatalogueTables(spark, data_dir).release_lines, positions=False)
    return connected_groups(accepted.select("artist_id", "artist_name"))


ARTIST_IDENTITY_GROUPS_SQL = "WITH RECURSIVE " + with_ctes(
    RELEASES_CTE,
    "pairs AS (SELECT DISTINCT artist_name, artist_id FROM accepted)",
    "hub AS (SELECT artist_name, min(artist_id) AS h FROM pairs GROUP BY artist_name)",
    """edges AS (SELECT p.artist_id AS a, h.h AS b FROM pairs p JOIN hub h USING (artist_name)
                UNION SELECT h.h, p.artist_id FROM pairs p JOIN hub h USING (artist_name))""",
    """reach(a, b) AS (SELECT a, b FROM edges
                      UNION SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a)""",
    "g AS (SELECT a AS artist_id, min(b) AS group_id FROM reach GROUP BY a)",
    body="SELECT artist_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g",
)[len("WITH ") :]


def label_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid label id: its alias group (smallest id sharing a name, directly or through chains) and size.

    Names compare exactly; a null name links nothing, so an id named only by
    nulls is a group of its own.
    """
    parsed = parse_label_lines(CatalogueTables(spark, data_dir).label_lines).where(F.col("label_id").isNotNull())
    # A null name gets a link key of its own id, which no real name can equal.
    link = F.when(F.col("label_name").isNull(), F.concat(F.lit("\x00"), F.col("label_id").cast("string"))).otherwise(
        F.concat(F.lit("\x01"), F.col("label_name"))
    )
    return connected_groups(parsed.select("label_id", link.alias("_link")), node="label_id", link="_link")


LABEL_ALIAS_GROUPS_SQL = "WITH RECURSIVE " + with_ctes(
    LABELS_CTE,
    "ids AS (SELECT DISTINCT label_id FROM labels_parsed WHERE label_id IS NOT NULL)",
    """pairs AS (SELECT DISTINCT label_name, label_id FROM labels_parsed
               WHERE label_id IS NOT NULL AND label_name IS NOT NULL)""",
    "hub AS (SELECT label_name, min(label_id) AS h FROM pairs GROUP BY label_name)",
    """edges AS (SELECT label_id AS a, label_id AS b FROM ids
                UNION SELECT p.label_id, h.h FROM pairs p JOIN hub h USING (label_name)
                UNION SELECT h.h, p.label_id FROM pairs p JOIN hub h USING (label_name))""",
    """reach(a, b) AS (SELECT a, b FROM edges
                      UNION SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a)""",
    "g AS (SELECT a AS label_id, min(b) AS group_id FROM reach GROUP BY a)",
    body="SELECT label_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g",
)[len("WITH ") :]
