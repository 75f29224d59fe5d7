"""Secrets in whole texts: strict patterns, plus tokens that pass a battery of randomness tests.

A long token's encoding is inferred from its characters (hex, base32 or base64).
Three tests ask whether its symbols look drawn at random: chi-squared uniformity
over quarters of the alphabet, runs above and below its middle, and correlation
of neighbours. How high the combined p-value must be depends on encoding and
length: for each such class the corpus' own p-values tell how many accepted
tokens would be ordinary text, and the cut keeps that share small.

Everything is built from Spark SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
TOKEN = "[A-Za-z0-9+/_-]{20,}"

# Inferred encodings in the order they are tried, and their alphabets.
ENCODINGS = (
    ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
BINS = 20
BLOCK = 256
SPAN = "array<struct<start: long, end: long, token: string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(items: Column, kind: str, start: int, step: Callable[[Column, Column], Column]) -> Column:
    """Each item with the state after it: an array of ``(item, state)``, for items of the type ``kind``.

    ``step`` gives the next state, a whole number, from the last one and an item.
    A growing array is copied at each addition, so items are added in blocks; the
    work thus stays close to the number of items.
    """
    pairs = f"array<struct<item: {kind}, state: bigint>>"

    def add(done: Column, item: Column) -> Column:
        return _bound(step(done["state"], item), lambda state: F.struct(
            state.alias("state"), F.concat(done["found"], F.array(F.struct(item.alias("item"), state.alias("state")))).alias("found")
        ))

    def add_block(done: Column, block: Column) -> Column:
        begin = F.struct(done["state"].alias("state"), F.array().cast(pairs).alias("found"))
        return _bound(F.aggregate(block, begin, add), lambda r: F.struct(
            r["state"].alias("state"), F.concat(done["found"], F.array(r["found"])).alias("found")
        ))

    def blocks(every: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.greatest(F.size(every) - 1, F.lit(0)), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.slice(every, first + 1, BLOCK))

    begin = F.struct(F.lit(start).cast("long").alias("state"), F.array().cast(f"array<{pairs}>").alias("found"))
    return _bound(items, lambda every: F.aggregate(blocks(every), begin, add_block, lambda done: F.flatten(done["found"])))


def pattern_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``(start, end, token)`` in code points, ends exclusive."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pieces = _bound(matches, lambda found: F.zip_with(
        F.slice(gaps, 1, F.size(found)), found, lambda gap, token: F.struct(gap.alias("gap"), token.alias("token"))
    ))
    ends = running(pieces, "struct<gap: int, token: string>", 0, lambda at, piece: at + piece["gap"] + F.length(piece["token"]))
    spans = F.transform(ends, lambda e: F.struct(
        (e["state"] - F.length(e["item"]["token"])).alias("start"), e["state"].alias("end"), e["item"]["token"].alias("token")
    ))
    # Most texts have no match, and then the text is not split at all.
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(SPAN))


def apart(tokens: Column, spans: Column) -> Column:
    """The ``tokens`` that touch none of the ``spans``, both with ``start`` and ``end``, as ``(start, end)``.

    Both are gone through once from either side in the order of their starts: a
    token touches a span if an earlier one reaches into it, or if the next one
    begins before the token's end.
    """
    plain = lambda array, token: F.transform(array, lambda s: F.struct(
        s["start"].cast("long").alias("start"), F.lit(token).alias("token"), s["end"].cast("long").alias("end")
    ))
    kind = "struct<start: bigint, token: boolean, end: bigint>"
    every = F.array_sort(F.concat(plain(spans, False), plain(tokens, True)))
    reached = running(every, kind, -1, lambda reach, s: F.when(s["token"], reach).otherwise(F.greatest(reach, s["end"])))
    free = F.filter(reached, lambda r: ~r["item"]["token"] | (r["state"] <= r["item"]["start"]))
    back = F.reverse(F.transform(free, lambda r: r["item"]))
    following = running(back, kind, (1 << 62), lambda after, s: F.when(s["token"], after).otherwise(s["start"]))
    kept = F.filter(following, lambda r: r["item"]["token"] & (r["state"] >= r["item"]["end"]))
    return F.transform(kept, lambda r: F.struct(r["item"]["start"].alias("start"), r["item"]["end"].alias("end")))


def _of_kind(spans: Column, kind: str) -> Column:
    number = KINDS.index(kind)
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))


def normal_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(700.0))))


def tested_tokens(text: Column) -> Column:
    """Long tokens as ``(start, end, coding, size, digest, p)``: place, number of the encoding, length class, hash, p-value.

    A small p-value means that the token is not random. The tests are combined
    by their smallest p-value (Sidak), which is uniform for random tokens.
    """

    def coded(s: Column) -> Column:
        coding = F.lit(len(ENCODINGS) - 1)
        for number, (pattern, _) in reversed([*enumerate(ENCODINGS)][:-1]):
            coding = F.when(s["token"].rlike(pattern), number).otherwise(coding)
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["token"].alias("token"), coding.alias("coding"))

    def placed(s: Column) -> Column:
        alphabet = F.element_at(F.array(*(F.lit(symbols) for _, symbols in ENCODINGS)), s["coding"] + 1)
        plain = F.when(s["coding"] == 0, F.lower(s["token"])).otherwise(F.translate(s["token"], "-_", "+/"))
        # Places in the alphabet, scaled to 0 up to 1.
        places = F.transform(F.split(plain, ""), lambda c: (F.instr(alphabet, c) - 0.5) / F.length(alphabet))
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["coding"].alias("coding"), F.xxhash64(plain).alias("digest"), places.alias("v")
        )

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def measured(s: Column) -> Column:
        v, n = s["v"], F.size(s["v"]).cast("double")
        left, right = F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1)
        quarters = [F.size(F.filter(v, lambda x: F.floor(x * 4) == F.lit(k))) for k in range(4)]
        changes = total(F.zip_with(left, right, lambda a, b: ((a < 0.5) != (b < 0.5)).cast("double")))
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["coding"].alias("coding"), s["digest"].alias("digest"), n.alias("n"),
            (sum((q - n / 4) * (q - n / 4) for q in quarters) * 4 / n).alias("chi"),
            (changes + 1).alias("runs"),
            F.size(F.filter(v, lambda x: x < 0.5)).cast("double").alias("low"),
            total(v).alias("sum"),
            total(F.transform(v, lambda x: x * x)).alias("squares"),
            total(F.zip_with(left, right, lambda a, b: a * b)).alias("products"),
        )

    def judged(s: Column) -> Column:
        n, mean = s["n"], s["sum"] / s["n"]
        # Chi-squared with three degrees of freedom as a normal value (Wilson and Hilferty).
        uniform = normal_tail((F.cbrt(s["chi"] / 3) - (1 - 2 / 27)) / (2 / 27) ** 0.5)
        expected = 2 * s["low"] * (n - s["low"]) / n + 1
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
        runs = 2 * normal_tail(F.abs(s["runs"] - expected) / spread)
        variance = F.greatest(s["squares"] - n * mean * mean, F.lit(1e-9))
        serial = 2 * normal_tail(F.abs((s["products"] - (n - 1) * mean * mean) / variance) * F.sqrt(n))
        least = F.least(uniform, runs, serial, F.lit(1.0))
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["coding"].alias("coding"),
            F.floor(F.log2(n)).cast("int").alias("size"),
            s["digest"].alias("digest"),
            (1 - F.pow(1 - least, 3)).alias("p"),
        )

    found = pattern_spans(text, TOKEN)
    for step in (coded, placed, measured, judged):
        found = F.transform(found, step)
    return found


def fit_cuts(docs: DataFrame, most_false: float = 0.05) -> dict[tuple[int, int], float]:
    """For each encoding and length class, the p-value from which at most ``most_false`` of the different tokens are ordinary text.

    Random tokens have uniform p-values, so twice the tokens above one half
    estimate their number, and what a cut accepts beyond their share is false.
    Copies of a token share its p-value and would look like such an excess, so each
    different token counts once. All documents count; the driver receives ``BINS``
    sums for each class.
    """
    tokens = docs.select(F.explode(tested_tokens(F.col("text"))).alias("t"))
    keys = "t.coding", "t.size", F.least(F.floor(F.col("t.p") * BINS), F.lit(BINS - 1)).alias("bin")
    tallies = tokens.groupBy(*keys).agg(F.count_distinct("t.digest")).collect()
    bins: dict[tuple[int, int], list[int]] = {}
    for coding, size, at, count in tallies:
        bins.setdefault((coding, size), [0] * BINS)[at] += count
    cuts = {}
    for group, counts in bins.items():
        random = 2 * sum(counts[BINS // 2 :])
        for k in range(1, BINS // 2 + 1):
            accepted = sum(counts[k:])
            if accepted and accepted - random * (1 - k / BINS) <= most_false * accepted:
                cuts[group] = k / BINS
                break
    return cuts


def secret_spans(docs: DataFrame, cuts: dict[tuple[int, int], float]) -> DataFrame:
    """``doc_id, strict, spans``: arrays of ``(start, kind, end)`` by start, then kind, where kind numbers ``KINDS``.

    ``strict`` holds what the patterns find, ``spans`` also the random tokens that
    touch none of these. A null or empty text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(pattern_spans(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["token"], ASSIGN, 1)) >= 12)
    strict = F.array_sort(
        F.concat(_of_kind(assigned, "assign"), _of_kind(pattern_spans(text, ACCESS), "access"), _of_kind(pattern_spans(text, HEX), "hex"))
    )

    def accepted(t: Column) -> Column:
        fits = F.lit(False)
        for (coding, size), cut in sorted(cuts.items()):
            fits = fits | ((t["coding"] == coding) & (t["size"] == size) & (t["p"] >= cut))
        return fits

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), strict.alias("strict"), F.filter(tested_tokens(text), accepted).alias("random"))
    others = F.when(F.size("random") > 0, apart(F.col("random"), F.col("strict"))).otherwise(F.array().cast("array<struct<start: bigint, end: bigint>>"))
    return found.select("doc_id", "strict", F.array_sort(F.concat("strict", _of_kind(others, "random"))).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by kind, a digest of the pattern spans and the list of all spans, for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = secret_spans(docs, fit_cuts(docs))

    def joined(column: str) -> Column:
        name = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", F.element_at(name, s["kind"] + 1), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(joined("strict"), 256).alias("base_sha256"), joined("spans").alias("spans")
    )
