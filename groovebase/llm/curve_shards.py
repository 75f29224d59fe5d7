"""Shards along a Hilbert curve through several metadata columns.

Language, source and size are quantised into cells, cells are ordered by their
place on the curve, and equal runs of that order become shards. Neighbours on
the curve are alike in every column, so files keep narrow value ranges and
readers can skip them by any of the columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovebase.llm.tables import written

BITS = 4
"""Each column is cut into ``2 ** BITS`` ranges that hold about equally many rows."""

SALTS = 1024
"""Hash buckets that split a cell's rows, so that a crowded cell is numbered by many tasks."""


def curve_tables(dims: int) -> tuple[list[int], list[int]]:
    """The Hilbert curve as a state machine: output digit and next state, for each state and corner.

    A state is a corner to enter by and a direction to leave by; corners have one
    bit per dimension.
    """
    size = 1 << dims

    def turn(value: int, by: int) -> int:
        by %= dims
        return (value << by | value >> (dims - by)) & (size - 1)

    def gray(value: int) -> int:
        return value ^ value >> 1

    place = {gray(w): w for w in range(size)}
    digits, states = [], []
    for state in range(size * dims):
        enter, leave = divmod(state, dims)
        for corner in range(size):
            w = place[turn(corner ^ enter, -leave - 1)]
            trailing = lambda v: (v ^ (v + 1)).bit_length() - 1
            step = 0 if w == 0 else trailing(w if w % 2 else w - 1) % dims
            start = 0 if w == 0 else gray((w - 1) // 2 * 2)
            digits.append(w)
            states.append((enter ^ turn(start, leave + 1)) * dims + (leave + step + 1) % dims)
    return digits, states


def curve_index(ranges: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a cell given by its range number in each dimension."""
    dims = len(ranges)
    digits, states = (F.array(*map(F.lit, table)) for table in curve_tables(dims))
    corners = F.array(*[
        sum((F.shiftright(r, bit).bitwiseAND(1) * (1 << k) for k, r in enumerate(ranges)), F.lit(0)) for bit in reversed(range(bits))
    ])
    start = F.struct(F.lit(0).alias("place"), F.lit(0).alias("state"))

    def step(at: Column, corner: Column) -> Column:
        entry = at["state"] * (1 << dims) + corner
        return F.struct((at["place"] * (1 << dims) + F.get(digits, entry)).alias("place"), F.get(states, entry).alias("state"))

    return F.aggregate(corners, start, step, lambda at: at["place"])


def text_ranges(docs: DataFrame, columns: tuple[str, ...]) -> dict[str, list[str]]:
    """For each text column, the values at which a new range begins; null lies before all of them.

    Rows are counted by value, and the counts are summed up in the order of the
    whole values: within sorted pieces, then over the few pieces.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("dim"), F.col(c).cast("string").alias("value")) for c in columns))
    counts = docs.select(F.explode(pairs).alias("pair")).groupBy("pair.dim", "pair.value").agg(F.count(F.lit(1)).alias("rows"))
    counts = written(counts.orderBy("dim", "value").withColumn("piece", F.spark_partition_id()), "curve-values")
    pieces = counts.groupBy("dim", "piece").agg(F.sum("rows").alias("piece_rows")).select(
        "dim", "piece",
        (F.sum("piece_rows").over(Window.partitionBy("dim").orderBy("piece")) - F.col("piece_rows")).alias("piece_first"),
        F.sum("piece_rows").over(Window.partitionBy("dim")).alias("total"),
    )
    before = F.sum("rows").over(Window.partitionBy("dim", "piece").orderBy("value")) - F.col("rows")
    placed = counts.withColumn("before", before).join(F.broadcast(pieces), ["dim", "piece"])
    numbered = placed.withColumn("range", F.expr(f"(piece_first + before) * {1 << BITS} div total")).where("range > 0")
    starts: dict[str, list[str]] = {c: [] for c in columns}
    for row in numbered.groupBy("dim", "range").agg(F.min("value").alias("start")).collect():
        starts[row.dim].append(row.start)
    return starts


def curve_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard, curve`` for every row of ``docs``.

    Shards hold equally many rows, at most one apart (law ``rows``); ``slot``
    numbers a shard's rows from 0 in curve order. A null text counts as empty,
    null metadata as the lowest value. Rows that are equal get neighbouring slots.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
    )
    rows = written(measured, "measured")  # all later steps read these small columns, not the texts
    starts = text_ranges(rows, ("lang", "source"))
    shares = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    cuts = rows.agg(F.percentile_approx("size", shares, 10_000)).first()[0]
    ranges = [sum(((F.col(c) >= start).cast("int") for start in starts[c]), F.lit(0)) for c in ("lang", "source")]
    ranges.append(sum(((F.col("size") > cut).cast("int") for cut in set(cuts or ())), F.lit(0)))

    placed = rows.select(
        "doc_id", "size", "text_crc32",
        curve_index([F.coalesce(r, F.lit(0)) for r in ranges]).alias("curve"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"),
    )
    counts = placed.groupBy("curve", "salt").agg(F.count(F.lit(1)).alias("rows"))
    # At most 2 ** (3 * BITS) rows, one per cell.
    cells = counts.groupBy("curve").agg(F.sum("rows").alias("cell_rows"))
    cells = cells.select(
        "curve",
        (F.sum("cell_rows").over(Window.orderBy("curve")) - F.col("cell_rows")).alias("cell_first"),
        F.sum("cell_rows").over(Window.partitionBy()).alias("total"),
    )
    before = F.sum("rows").over(Window.partitionBy("curve").orderBy("salt")) - F.col("rows")
    firsts = counts.select("curve", "salt", before.alias("salt_first")).join(F.broadcast(cells), "curve")
    own = F.row_number().over(Window.partitionBy("curve", "salt").orderBy("doc_id", "text_crc32", "size")) - 1
    ranked = placed.withColumn("own", own).join(firsts, ["curve", "salt"]).withColumn(
        "rank", F.col("cell_first") + F.col("salt_first") + F.col("own")
    )
    shard = F.expr(f"(rank * {shards}) div total")
    return ranked.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def write_shards(docs: DataFrame, folder: str, shards: int = 8) -> None:
    """Write ``docs`` to a new ``folder`` as Parquet, one subfolder per shard, in curve order.

    A row is placed by id, size and checksum of its text; rows that agree in these stand together.
    """
    text = F.coalesce("text", F.lit(""))
    places = curve_shards(docs, shards).groupBy("doc_id", "size", "text_crc32").agg(F.min(F.struct("shard", "slot")).alias("at")).select(
        F.col("doc_id").alias("placed_id"), F.col("size").alias("placed_size"), F.col("text_crc32").alias("placed_crc32"), "at.shard", "at.slot"
    )
    same = (
        F.col("doc_id").eqNullSafe(F.col("placed_id"))
        & (F.octet_length(text) + 1 == F.col("placed_size")) & (F.crc32(F.encode(text, "UTF-8")) == F.col("placed_crc32"))
    )
    kept = docs.drop("shard", "slot").join(places, same).drop("placed_id", "placed_size", "placed_crc32")
    kept.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equally many rows."""
    return curve_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
