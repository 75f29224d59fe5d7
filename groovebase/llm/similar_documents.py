"""Exact n-gram Jaccard join with a token-group matrix.

Two documents link when their sets of word shingles have at least a given share
in common. The join never writes all pairs:

1. **Signatures.** A set is cut into more parts than the sets of two linked
   documents can differ in, so they agree in a known number of whole parts. A
   document that shares fewer with all others links with nothing.
2. **Groups.** Documents that share signatures move to the same group, the one
   led by the smallest set code among them.
3. **Matrix.** Signature by group holds the union of each group's signatures. It
   bounds what a document can share with any member, and so shows which groups
   it must visit besides its own.
4. **Tiles.** Crowded groups are split into blocks. All members first meet a few
   leads; those that link with the same ones are settled. Every other member then
   meets the whole group, two blocks in one bounded task. There the union of a
   block's shingles bounds the overlap of each visitor; only visitors whose bound
   is high enough are compared.
5. **Components.** A tile returns each document's smallest linked partner, and
   these stars are joined into components.

Equal sets are compared once, whatever the number of copies.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovebase.llm.tables import written
from groovebase.llm.words import mix, slices, windows, words

TILE_SHINGLES = 500_000
"""Shingles in one block of a group; a task holds two blocks."""
LEADS = 8
"""Members of a group of several blocks that all others meet first."""

_SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)
_SMALL = 12
"""With no more parts than this, all differences could hit every filled part; four independent cuts are then made."""

_BOUNDS = [1]
while _BOUNDS[-1] < 1 << 40:
    _BOUNDS.append(max(_BOUNDS[-1] + 1, _BOUNDS[-1] * 3 // 2))
_BOUNDS = np.array(_BOUNDS)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct codes of all runs of ``size`` words of every row, sorted.

    A-Z count as a-z. A text with fewer words is one run; without words the set is empty.
    """
    found = words(column, lower=True)
    counts = np.bincount(found.row, minlength=len(column))
    codes, at = windows(found.code, found.row, size)
    ends = np.searchsorted(found.row[at], np.arange(len(column)), side="right")
    starts = np.concatenate([[0], ends[:-1]])
    first = np.concatenate([[0], np.cumsum(counts)])
    return [
        np.unique(codes[a:b]) if b > a else windows(found.code[first[k] : first[k + 1]], np.zeros(n, dtype=np.int64), int(n))[0] if n else codes[:0]
        for k, (a, b, n) in enumerate(zip(starts, ends, counts, strict=True))
    ]


def set_code(shingles: np.ndarray) -> int:
    """A 64-bit code of a whole set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Codes of the parts of a set, and how many of them it shares with any linked set.

    Two linked sets of a and b shingles differ in at most (a + b) times
    (100 - percent) / (100 + percent) of them. Sets are cut alike within a size
    class, that of the larger set; a set also takes part in the class above if a
    partner may be there. Each gives as many parts as it can differ in, plus the
    number to share.
    """
    count = len(shingles)
    if not count:
        return np.zeros(0, dtype=np.int64), 1
    out, need = [], count
    largest = count * 100 // percent
    for level in {int(np.searchsorted(_BOUNDS, size, side="right")) for size in (count, largest)}:
        most = int(_BOUNDS[level]) - 1
        alike = 1 + most // 50
        parts = 2 * most * (100 - percent) // (100 + percent) + alike
        given = (count + min(largest, most)) * (100 - percent) // (100 + percent) + alike
        for seed in _SEEDS[: 1 if parts > _SMALL or parts == 1 else None]:
            codes = mix(shingles * np.uint64(seed))
            part = ((codes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            low, high = (codes & np.uint64(0xFFFFFFFF)).astype(np.float64), (codes >> np.uint64(32)).astype(np.float64)
            filled = np.flatnonzero(np.bincount(part, minlength=parts)[:given])
            sums = [np.bincount(part, half, parts)[filled].astype(np.uint64) for half in (low, high)]
            key = mix(filled.astype(np.uint64) + np.uint64(level << 40) + np.uint64(seed))
            out.append(mix(mix(sums[0] + key) + sums[1]))
            need = min(need, max(1, alike - (given - len(filled))))  # parts that are empty in both show nothing
    return np.concatenate(out).view(np.int64), need


def signed_documents(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, node, need, signatures``: every document with its set's code (null when empty) and signatures."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column(1), size)
                signs, needs = zip(*(signatures(s, percent) for s in sets), strict=True)
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in signs])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([set_code(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array(needs, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*signs, np.zeros(0, dtype=np.int64)]))),
                    ],
                    names=["doc_id", "n_shingles", "node", "need", "signatures"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, n_shingles long, node long, need long, signatures array<long>")


def link_blocks(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """The smallest linked partner, direct or through others, of every set of two blocks.

    Sets are numbered through both blocks. ``right`` is None when a block meets itself.
    Sets of the largest component so far are compared only with those outside it,
    so a block of near copies takes about as long as reading it a few times.
    """
    inside = right is None
    right = left if inside else right
    shift = 0 if inside else len(left)
    label = np.arange(shift + len(right))
    sizes = np.array([len(s) for s in right])
    tokens, owners = np.concatenate(right), np.repeat(np.arange(len(right), dtype=np.int32), sizes)
    order = np.argsort(tokens, kind="stable")
    whole = outside = tokens[order], owners[order]
    main, rest = 0, np.arange(len(right))
    for k, own in enumerate(left):
        tokens, owners = index = outside if label[k] == main else whole
        low, high = np.searchsorted(tokens, own, side="left"), np.searchsorted(tokens, own, side="right")
        times = high - low
        # The overlap with any one set is at most the overlap with the union of all.
        if 100 * np.count_nonzero(times > (inside and index is whole)) < percent * len(own):
            continue
        ends = np.cumsum(times)
        common = np.bincount(owners[np.arange(ends[-1]) + np.repeat(low - ends + times, times)], minlength=len(right))
        linked = np.flatnonzero(100 * common >= percent * (len(own) + sizes - common)) + shift
        groups = np.unique(np.append(label[linked], label[k]))
        if len(groups) == 1:
            continue
        label[np.isin(label, groups)] = groups[0]
        if main in groups:
            main = groups[0]
        elif np.count_nonzero(label == groups[0]) > 2 * np.count_nonzero(label == main):
            main, rest, outside = groups[0], np.arange(len(right)), whole
        within = label[shift + rest] == main
        if 2 * np.count_nonzero(within) >= len(rest) > 0:
            rest = rest[~within]
            kept = np.isin(whole[1], rest)
            outside = whole[0][kept], whole[1][kept]
    return label


def _sets(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    return np.asarray(table.column("node")), [np.frombuffer(data, dtype=np.uint64) for data in table.column("shingles").to_pylist()]


def settled_members(visits: DataFrame, large: DataFrame, sets: Callable[[DataFrame], DataFrame], percent: int) -> tuple[DataFrame, DataFrame]:
    """Stars ``node, partner`` around a few leads of every large group, and the members ``grp, node`` they settle.

    Settled members of a group are all in one component, so they needn't be
    compared with each other. Every member meets only the ``LEADS`` leads.
    """
    placed = visits.join(large, "grp").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    order = Window.partitionBy("grp").orderBy(F.xxhash64("node", F.lit(1)), "node")
    leads = placed.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= LEADS)
    sent = leads.select("node", "grp", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("leads"))

    def meet(table: pa.Table) -> pa.Table:
        lead = np.asarray(table.column("leads"))
        (nodes, members), (names, firsts) = _sets(table.filter(pa.array(~lead))), _sets(table.filter(pa.array(lead)))
        met = [[] for _ in nodes]
        for name, first in sorted(zip(names.tolist(), firsts, strict=True), key=lambda pair: pair[0]):
            for own, found in zip(members, met, strict=True):
                common = np.count_nonzero(np.isin(own, first, assume_unique=True))
                if 100 * common >= percent * (len(own) + len(first) - common):
                    found.append(name)
        return pa.table({"grp": table.column("grp")[: len(nodes)], "node": nodes, "met": pa.array(met, pa.list_(pa.int64()))})

    rows = placed.select("node", "grp", "block", F.lit(False).alias("leads")).unionAll(sent)
    met = written(
        rows.join(sets(placed.select("node").distinct()), "node").groupBy("grp", "block")
        .applyInArrow(meet, "grp long, node long, met array<long>").where(F.size("met") > 0),
        "met-leads",
    )

    def largest(table: pa.Table) -> pa.Table:
        """The leads of the component with most members; a group has at most ``2 ** LEADS`` rows."""
        parts: list[tuple[set[int], int]] = []
        for found, members in zip(table.column("met").to_pylist(), table.column("members").to_pylist(), strict=True):
            touched = [part for part in parts if part[0] & set(found)]
            parts = [part for part in parts if not part[0] & set(found)]
            parts.append((set(found).union(*(p[0] for p in touched)), members + sum(p[1] for p in touched)))
        best = max(parts, key=lambda part: (part[1], min(part[0])))
        return pa.table({"grp": table.column("grp")[:1], "main": pa.array([sorted(best[0])], pa.list_(pa.int64()))})

    main = met.groupBy("grp", "met").agg(F.count(F.lit(1)).alias("members")).groupBy("grp").applyInArrow(largest, "grp long, main array<long>")
    stars = met.select("node", F.explode("met").alias("partner")).where("node != partner")
    return stars, met.join(main, "grp").where(F.arrays_overlap("met", "main")).select("grp", "node")


def links(visits: DataFrame, sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``node, partner``: stars of linked sets, from all visits ``node, n_shingles, grp`` to groups.

    ``sets`` gives ``node, shingles`` for a table of nodes. Tiles join every block
    of unsettled members with all blocks of their group, never settled with settled.
    """
    totals = visits.groupBy("grp").agg(F.sum("n_shingles").alias("total"), F.count(F.lit(1)).alias("visitors")).where("visitors > 1")
    blocks = written(totals.select("grp", F.ceil(F.col("total") / TILE_SHINGLES).cast("int").alias("blocks")), "groups")
    large = blocks.where("blocks > 1")
    stars, visits = None, visits.join(blocks.select("grp"), "grp").withColumn("settled", F.lit(False))
    if not large.isEmpty():
        stars, settled = settled_members(visits, large, sets, percent)
        settled = written(settled.withColumn("settled", F.lit(True)), "settled")
        visits = visits.drop("settled").join(settled, ["grp", "node"], "left").withColumn("settled", F.coalesce("settled", F.lit(False)))

    size = F.col("n_shingles")
    parts = visits.groupBy("grp").agg(
        *(F.ceil(F.coalesce(F.sum(F.when(of, size)), F.lit(0)) / TILE_SHINGLES).cast("int").alias(name)
          for name, of in (("open", ~F.col("settled")), ("closed", F.col("settled"))))
    ).where("open > 0")
    code = F.xxhash64("node")
    placed = visits.join(parts, "grp").withColumn(
        "block", F.when(F.col("settled"), F.col("open") + F.pmod(code, F.col("closed"))).otherwise(F.pmod(code, F.col("open"))).cast("int")
    )
    others = F.when(F.col("settled"), F.col("open")).otherwise(F.col("open") + F.col("closed"))
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), others - 1))).select(
        "node", "grp", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("node", "ascending")])
        block, (nodes, found) = np.asarray(table.column("block")), _sets(table)
        border = int(np.searchsorted(block, block[0], side="right"))
        if border == len(nodes) and table.column("i")[0] != table.column("j")[0]:
            label = np.arange(len(nodes))  # the other block is empty
        else:
            label = link_blocks(found[:border], found[border:] or None, percent)
        moved = np.flatnonzero(label != np.arange(len(nodes)))
        return pa.table({"node": nodes[moved], "partner": nodes[label[moved]]})

    pairs = tiles.join(sets(placed.select("node").distinct()), "node").groupBy("grp", "i", "j").applyInArrow(compare, "node long, partner long")
    return pairs if stars is None else pairs.unionAll(stars)


def components(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node reachable from every node of ``node, partner`` edges.

    Each round every node takes the smallest root among its partners and then
    its root's root, so chains shrink by more than half.
    """
    edges = written(edges, "links")
    both = written(edges.unionAll(edges.select("partner", "node")).distinct(), "edges")
    roots = written(both.groupBy("node").agg(F.least("node", F.min("partner")).alias("root")), "roots")
    while True:
        partner = roots.select(F.col("node").alias("partner"), F.col("root").alias("partner_root"))
        nearer = both.join(partner, "partner").groupBy("node").agg(F.min("partner_root").alias("nearer"))
        taken = roots.join(nearer, "node").select("node", F.col("root").alias("old"), F.least("root", "nearer").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        after = written(taken.join(above, "root").select("node", "old", F.least("root", "above").alias("root")), "roots")
        roots = after.select("node", "root")
        if after.where("root < old").isEmpty():
            return roots


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents link when ``100 * common >= percent * union`` for their sets of
    ``size``-word shingles. ``component_id`` is the smallest ``doc_id`` reachable
    by links; documents without words link with nothing. Rows that repeat an id
    are linked, also when their texts differ; a row without an id has no component.

    Shingles and sets are told apart by 64-bit codes. Signatures find a pair at
    the very edge of ``percent`` with probability above 0.99999.
    """
    signed = written(signed_documents(docs, size, percent), "signatures")
    known = signed.where("doc_id is not null and node is not null")
    # Both sides of the join read this one shuffle, the largest of all steps.
    rows = known.select("node", F.explode("signatures").alias("sign")).repartition("sign")
    shared = rows.groupBy("sign").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where("lead < last").select("sign", "lead")
    led = written(rows.join(shared, "sign").distinct(), "shared")
    able = (
        led.groupBy("node").agg(F.count(F.lit(1)).alias("shares"))
        .join(known.select("node", "n_shingles", "need").distinct(), "node").where("shares >= need").drop("shares")
    )
    members = written(led.join(able, "node"), "members")

    first = members.groupBy("node").agg(F.min("lead").alias("near"))
    nearest = members.join(first, "node").groupBy("sign").agg(F.min("near").alias("grp"))
    homes = written(members.join(nearest, "sign").groupBy("node", "n_shingles", "need").agg(F.min("grp").alias("home")), "homes")

    held = members.select("sign", "node").join(homes, "node")
    mixed = held.groupBy("sign").agg(F.min("home").alias("a"), F.max("home").alias("b")).where("a < b").select("sign")
    matrix = held.join(mixed, "sign")
    away = (
        matrix.join(matrix.select("sign", F.col("home").alias("grp")).distinct(), "sign").where("grp < home")
        .groupBy("node", "n_shingles", "need", "grp").agg(F.count(F.lit(1)).alias("shares")).where("shares >= need")
        .select("node", "n_shingles", "grp")
    )
    visits = written(homes.select("node", "n_shingles", F.col("home").alias("grp")).unionAll(away), "visits")

    chosen = written(signed.join(homes.select("node"), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "chosen")

    def sets_of(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [s for s in shingle_sets(part.column(0), size) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_code(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["node", "shingles"],
                )

    def sets(nodes: DataFrame) -> DataFrame:
        # Written ids have a known size. While they are few, Spark sends them to the texts and shuffles no text.
        ids = written(chosen.join(nodes, "node").select("doc_id").distinct(), "chosen-ids")
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ids, "doc_id", "left_semi")
        # An id may stand for several texts, so sets of other nodes may come along.
        found = texts.select("text").mapInArrow(sets_of, "node long, shingles binary")
        return found.dropDuplicates(["node"])

    same = known.groupBy("doc_id").agg(F.min("node").alias("partner"), F.max("node").alias("last")).where("partner < last").select("doc_id", "partner")
    same = known.join(same, "doc_id").select("node", "partner").where("node != partner")
    roots = components(links(visits, sets, percent).unionAll(same))

    placed = signed.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id")
    )


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of every group of similar documents, with all columns: the one with the smallest id.

    Rows without an id and rows that repeat one take part by their own text, after
    all rows with an id of their own. Equal ones among them count once. Rows
    without words stay, but for such repeats.
    """
    repeated = written(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1"), "repeated-ids")
    if repeated.isEmpty() and docs.where("doc_id is null").isEmpty():
        spare = written(similar_documents(docs, size, percent).where("doc_id != component_id").select("doc_id"), "spare")
        return docs.join(spare, "doc_id", "left_anti").select(docs.columns)
    marked = docs.join(repeated, "doc_id", "left").withColumn("_odd", F.col("doc_id").isNull() | F.col("_rows").isNotNull())
    late = F.xxhash64("doc_id", "text", F.col("text").isNull()).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    keyed = marked.withColumn("_key", F.when(F.col("_odd"), late).otherwise(F.col("doc_id").cast("long")))
    found = similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text"), size, percent)
    spare = written(found.where("doc_id != component_id").select(F.col("doc_id").alias("_key")).distinct(), "spare")
    left = keyed.join(spare, "_key", "left_anti")
    return left.where("not _odd").unionAll(left.where("_odd").dropDuplicates(["_key"])).select(docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that have at least 90 % of their three-word shingles in common."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=90)
