"""Each operator against a plain version, an exact round trip or known answers, over odd rows and empty tables."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from groovebase.llm import benchmark_edits, boosting, byte_pairs, curve_shards, languages, line_windows, packing
from groovebase.llm import personal_data, quality_rules, secret_scan, similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, covered int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, empty and very long texts, ties, copies and clashing column names."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    page = lambda n: "\n".join(" ".join(rng.choice(words) for _ in range(9)) + "." for _ in range(n))
    base, copied = page(8), page(5)
    edited = base.replace(base.split()[20], "changed", 1)
    texts = [None, "", " \n\t\n", "one", "One two", "one two", base, base, edited, page(3) + "\n" + copied, copied + "\n" + page(2)]
    texts += [page(2000), "x" * 200_000, "é漢字🙂 \x00\x85 a b", "7" * 5000, page(6), page(6)]
    rows = [(k, text, "en" if k % 2 else None, None, len(text or ""), "kept", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, base, "en", "s", 1, "kept", 1)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return [(row.doc_id, row.text or "") for row in docs.select("doc_id", "text").collect()]


def test_boosted_trees_learn_and_keep_the_given_direction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (rng.random(4000) < 0.05)).astype(float)
    trees = boosting.fit_trees(x[:3000], y[:3000], {0: 1, 1: -1})
    assert ((trees.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    for f, sign in ((0, 1), (1, -1)):
        line = np.tile(x[0], (50, 1))
        line[:, f] = np.linspace(0, 1, 50)
        assert (np.diff(trees.score(line)) * sign >= -1e-12).all()


def test_document_statistics_equal_plain_counting(odd_docs, no_docs):
    model = quality_rules.QualityModel(boosting.fit_trees(np.zeros((0, 12)), np.zeros(0)), 0.0)
    found = Counter(tuple(row)[:7] for row in quality_rules.quality_report(odd_docs, model).collect())
    expected = Counter()
    for doc, text in texts_of(odd_docs):
        words = WORD.findall(text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        counts = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        expected[(doc, *counts, len(words) < 10 or 100 * len(repeated) > 20 * len(words))] += 1
    assert found == expected
    assert quality_rules.keep_good_documents(odd_docs, model).columns == odd_docs.columns
    assert quality_rules.quality_report(no_docs, model).count() == 0


def test_personal_data_spans():
    # All addresses and numbers are made up for the test; the card number is a well-known dummy.
    text = "é a.b@mail.example.com%x@y.org 10.0.0.256 1.2.3.4.5.6.7.8, 4111 1111 1111 1111 and +1 (212) 555-0100, 4111111111111112"
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.strict_spans(text)]
    assert found == [
        ("email", "a.b@mail.example.com"), ("email", "%x@y.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100"),
    ]
    assert personal_data.strict_spans("1" * 100_000 + "@" * 1000) == []


def test_loose_candidates_are_judged_by_format_and_context(spark, odd_docs, no_docs):
    # Made-up contact data.
    docs = spark.createDataFrame([(1, "please call me at (212) 555-0100 so"), (2, "on date 2024-05-17 so"), (3, "write to anna(at)mail.com so")], "doc_id long, text string")
    detector = personal_data.fit_detector()
    found = {row.doc_id: [(s.kind, s.start) for s in row.spans] for row in personal_data.personal_data_spans(docs, detector).collect()}
    assert found == {1: [("phone", 18)], 2: [], 3: [("email", 9)]}
    assert personal_data.personal_data_spans(odd_docs, detector).count() == odd_docs.count()
    assert personal_data.personal_data_spans(no_docs, detector).count() == 0


def test_unusual_formats_are_told_from_ordinary_numbers():
    # Made-up contact data and reserved or dummy numbers, in formats that strict patterns miss.
    personal = ["eva at mail dot org", "eva.k@mail [dot] com", "192 . 168 . 1 . 20", "2001:db8::8a2e:370:7334", "4111/1111/1111/1111",
                "3782.822463.10005", "1-800-555-0199", "00 44 20 7946 0958", "030/901820"]
    ordinary = ["17.05.2024", "100 200 300", "1.234.567", "10:20:30:40", "ISBN 978-3-16-148410-0", "1914-1918", "we look at every dot on", "15 @ 3.50", "1.2.3.265", "400.12.3.1",
                "1 234 567 890", "12/05/2024 10:30", "52.520.008.13", "10.0.0.256", "08:00-18:00 12.05.2024"]
    detector = personal_data.fit_detector()
    for text in personal + ordinary:
        whole = f"and so {text} is here"
        assert personal_data.strict_spans(whole) == []
        found = [whole[a:b] for _, a, b in personal_data._add_candidates([whole], [[]], detector)[0]]
        assert found == ([text] if text in personal else []), text


def test_thresholds_hold_for_formats_never_seen():
    detector = personal_data.fit_detector()
    for kind, threshold in enumerate(detector.thresholds):
        known, score = personal_data.held_out_scores(kind)
        assert (score[known == 0] > threshold).mean() <= 0.03
        assert known[score > threshold].mean() > 0.9


@pytest.mark.parametrize(("kind", "body"), [
    # Made-up addresses.
    ("email", "anna@mail .com"), ("email", "anna@mail. com"), ("email", "anna at maildot.com"), ("ip", "10 .0 .0 .1"), ("ip", "10. 0. 0. 1"),
    ("ip", "1.2.3.256"), ("ip", "2001:db8::1"),
])
def test_loose_addresses_are_candidates_without_other_marks(kind, body):
    text = f"so {body}, yes"
    assert (personal_data.KINDS.index(kind), 3, 3 + len(body)) in personal_data.loose_candidates(text)


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the rank files in TOKENIZER_DIR")
def test_encoding_equals_tiktoken_and_decodes_back(odd_docs, no_docs):
    pairs = byte_pairs.load_ranks(RANKS)
    library = tiktoken.Encoding("ranks", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    for row, (_, text) in zip(byte_pairs.encode_documents(odd_docs, RANKS, verify=True).collect(), texts_of(odd_docs), strict=True):
        ids = np.frombuffer(bytes(row.ids), dtype="<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert "".join(pairs.decode_stream(ids)) == text
    assert byte_pairs.encode_documents(no_docs, RANKS).count() == 0


def test_digest_is_fed_by_the_streaming_decoder(monkeypatch):
    table = byte_pairs.TokenTable({bytes([byte]): byte for byte in range(256)})
    text = "é漢字🙂 ab" * 3
    for step in (1, 2, 3, 5, 100):
        monkeypatch.setattr(byte_pairs, "DECODED_TOKENS", step)
        assert "".join(table.decode_stream(text.encode(), step)) == text
        assert table.decoded_sha256(text.encode()) == hashlib.sha256(text.encode()).hexdigest()
    # A cut character at the end becomes the replacement character.
    assert table.decoded_sha256("aé".encode()[:-1]) == hashlib.sha256("a\ufffd".encode()).hexdigest()


def test_packing_is_lossless_and_tight(spark):
    rng = np.random.default_rng(3)
    sizes = [0, 64, 65, 200, *rng.integers(1, 90, 300)]
    docs = {k: rng.integers(0, 50_000, size).astype("<u4") for k, size in enumerate(sizes)}
    encoded = spark.createDataFrame([(k, bytearray(v.tobytes())) for k, v in docs.items()], "doc_id long, ids binary").coalesce(1)
    rows = packing.pack_tokens(encoded, length=64).collect()
    back = {k: np.zeros(len(v), dtype="<u4") for k, v in docs.items()}
    for row in rows:
        ids, positions = np.frombuffer(bytes(row.ids), "<u2"), np.frombuffer(bytes(row.positions), "<u2")
        for doc, at, a, b in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            back[doc][at : at + b - a] = ids[a:b]
            assert positions[a:b].tolist() == list(range(b - a))
    assert all((back[k] == docs[k]).all() for k in docs)
    assert len(rows) <= 1.1 * sum(sizes) / 64 + 1


def test_large_token_ids_are_kept_or_refused(spark):
    ids = np.array([5, 70_000, 99_999], dtype="<u4")
    encoded = spark.createDataFrame([(1, bytearray(ids.tobytes()))], "doc_id long, ids binary")
    row = packing.pack_tokens(encoded, length=4, vocabulary=100_000).where("size(doc_ids) > 0").first()
    assert np.frombuffer(bytes(row.ids), "<u4").tolist() == [*ids, 50256]
    with pytest.raises(Exception, match="outside the vocabulary"):
        packing.pack_tokens(encoded, length=4).collect()


def test_shards_are_even_and_the_curve_is_continuous(odd_docs, no_docs):
    rows = curve_shards.curve_shards(odd_docs, 4).collect()
    counts = Counter(row.shard for row in rows)
    assert len(rows) == odd_docs.count() and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    assert curve_shards.curve_shards(no_docs).count() == 0
    digits, states = curve_shards.curve_tables(2)
    place = {}
    for x in range(8):
        for y in range(8):
            at = state = 0
            for bit in (2, 1, 0):
                entry = state * 4 + (x >> bit & 1) + 2 * (y >> bit & 1)
                at, state = at * 4 + digits[entry], states[entry]
            place[at] = x, y
    assert all(abs(place[k][0] - place[k + 1][0]) + abs(place[k][1] - place[k + 1][1]) == 1 for k in range(63))


def test_sources_with_a_common_beginning_get_ranges_of_their_own(spark):
    # Made-up addresses.
    rows = [(k, "same text", "en", f"https://host.example/{k % 32:02d}") for k in range(320)]
    docs = spark.createDataFrame([*rows, (999, "same text", None, None)], "doc_id long, text string, lang string, source string")
    places = {}
    for row in curve_shards.curve_shards(docs).where("doc_id < 999").collect():
        places.setdefault(row.curve, set()).add(row.doc_id % 32)
    assert len(places) == 16 and all(max(own) - min(own) < 3 for own in places.values())


def test_languages_are_told_apart(spark, odd_docs, no_docs):
    words = {"a": "the and that with from have this", "b": "der und nicht mit von haben diese", "c": "que los para con una este pero"}
    rng = np.random.default_rng(2)
    rows = [(k, " ".join(rng.choice(words["abc"[k % 3]].split(), 30)), "abc"[k % 3]) for k in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit_languages(docs.where("doc_id < 90"))
    found = languages.identify_languages(docs.where("doc_id >= 90"), model).collect()
    assert all(row.lang_pred == "abc"[row.doc_id % 3] and 0 <= row.score <= 1 for row in found)
    unknown = {row.doc_id for row in languages.identify_languages(odd_docs, model).collect() if row.lang_pred == "und"}
    assert unknown == {0, 1, 2, 14}
    assert languages.identify_languages(odd_docs, languages.fit_languages(no_docs)).where("lang_pred != 'und'").count() == 0


def test_edited_benchmark_items_are_found(spark, odd_docs, no_docs):
    item = "What is the name of the river that runs through the old town near the northern border of the country"
    docs = spark.createDataFrame([(1, f"so {item.upper()} yes"), (2, "x " + item.replace("river", "rivers").replace("old ", "") + " y"), (3, item[:60]), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "short"), (9, None), (None, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in benchmark_edits.benchmark_matches(docs, benchmark).collect()}
    assert found == {(1, 7, 0), (2, 7, 5), (1, None, 0), (2, None, 5)}
    assert {r.doc_id for r in benchmark_edits.drop_contaminated(docs, benchmark, block_chars=50).collect()} == {3, 4}
    assert benchmark_edits.drop_contaminated(odd_docs, no_docs.selectExpr("doc_id as item_id", "text")).count() == odd_docs.count()
    assert benchmark_edits.least_distance("kitten", "the sitting cat") == 2


def test_repeated_line_runs_are_cut(spark, odd_docs, no_docs):
    texts = ["a\nb\nc\nd", "x\nb\n\nc\nd\ny", "b\nc", "a\nb\nc\nd", "q\nq\nq\nq\nq"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.text for row in line_windows.remove_repeated_lines(docs).collect()}
    assert found == {0: "a\nb\nc\nd", 1: "x\ny", 2: "b\nc", 3: "", 4: "q"}
    cut = line_windows.remove_repeated_lines(odd_docs)
    assert cut.columns == [*odd_docs.columns, "n_removed_lines"] and cut.count() == odd_docs.count()
    assert line_windows.remove_repeated_lines(no_docs).count() == 0


def test_copies_of_short_texts_are_cut(spark):
    texts = ["one line", "b\nc", "one line", "\nb\n\nc", "one line\nb\nc\nd", "b", None, "", "c\nb"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {row.doc_id: (row.text, row.n_removed_lines) for row in line_windows.remove_repeated_lines(docs).collect()}
    assert found == {k: (text, 0) for k, text in enumerate(texts)} | {2: ("", 1), 3: ("", 3)}


@pytest.mark.parametrize(("size", "percent", "tile"), [(3, 90, 1_000_000), (5, 80, 1_000_000), (5, 80, 900)])
def test_components_equal_brute_force(spark, odd_docs, no_docs, monkeypatch, size, percent, tile):
    monkeypatch.setattr(similar_documents, "TILE_SHINGLES", tile)
    rng = np.random.default_rng(size)
    base = [f"w{k}" for k in rng.integers(0, 5000, 120)]
    near = []
    for k in range(60):
        words = list(base[: rng.integers(80, 121)])
        for at in rng.integers(0, len(words), rng.integers(0, 4)):
            words[at] = f"e{k}"
        near.append((1000 + k, " ".join(words)))
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(near, "doc_id long, text string"))
    sets = {}
    for doc, text in texts_of(docs):
        words = WORD.findall(text.translate({c: c + 32 for c in range(65, 91)}))
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets[doc] = runs
    root = {doc: doc for doc in sets if doc is not None}
    for _ in root:
        for a in root:
            for b in root:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in root):
            break
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents.similar_documents(docs, size, percent).collect()}
    assert found == {(doc, len(runs), root.get(doc)) for doc, runs in sets.items()}
    assert similar_documents.similar_documents(no_docs).count() == 0


def test_secrets_and_random_tokens(spark, odd_docs, no_docs):
    import base64

    # Random bytes and a made-up password.
    rng = np.random.default_rng(4)
    rows = [(k, f"é see {base64.urlsafe_b64encode(rng.bytes(30)).decode()} here") for k in range(60)]
    rows += [(100, 'Password = "hunter2hunter2" deadbeefdeadbeef'), (101, "token=short thisisaverylongwordwithoutanyspaces")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(secret_scan.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in secret_scan.secret_spans(docs, secret_scan.fit_cuts(docs)).collect()}
    assert found[100] == [("assign", 0, 26), ("hex", 28, 44)] and found[101] == []
    assert sum(found[k] == [("random", 6, 46)] for k in range(60)) > 45
    assert secret_scan.secret_spans(odd_docs, secret_scan.fit_cuts(odd_docs)).count() == odd_docs.count()
    assert secret_scan.secret_spans(no_docs, secret_scan.fit_cuts(no_docs)).count() == 0


def test_copies_of_a_random_token_do_not_hide_it(spark):
    # Random hex digits, made up for the test; the first token stands in many documents.
    rng = np.random.default_rng(6)
    tokens = [rng.bytes(20).hex().upper() for _ in range(300)]
    once = spark.createDataFrame(list(enumerate(tokens)), "doc_id long, text string")
    p = {row.doc_id: row.p for row in once.select("doc_id", secret_scan.tested_tokens(once.text)[0]["p"].alias("p")).collect()}
    copied = min(p, key=lambda k: abs(p[k] - 0.4))
    docs = once.unionAll(spark.createDataFrame([(1000 + k, tokens[copied]) for k in range(60)], once.schema))
    cuts = secret_scan.fit_cuts(docs)
    assert cuts == secret_scan.fit_cuts(once)
    found = {row.doc_id for row in secret_scan.secret_spans(docs, cuts).where("size(spans) = 1").collect()}
    assert found >= {copied, *range(1000, 1060)} and len(found) > 330


def test_short_benchmark_items_match_as_whole_words(spark):
    texts = ["so TEN  letters.", "often letters", "ten lettersx", "ten letter", "在北京大学学习", "often letters, ten letters"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "ten letters"), (2, "北京大学"), (3, " "), (4, "")], "item_id long, text string")
    found = {tuple(row) for row in benchmark_edits.benchmark_matches(docs, benchmark).collect()}
    assert found == {(0, 1, 0), (4, 2, 0), (5, 1, 0)}


def test_different_texts_of_one_id_are_cut_apart(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\ny"), (2, "q\na\nb\nc\nr\ns"), (2, "x\ny"), (3, "x\ny"), (None, "x\ny")]
    found = line_windows.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text) for r in found) == {(1, "a\nb\nc\nd"): 1, (2, "x\ny"): 2, (2, "q\nr\ns"): 1, (3, ""): 1, (None, "x\ny"): 1}


def test_written_shards_hold_every_row_once(spark, odd_docs, scratch):
    curve_shards.write_shards(odd_docs, f"{scratch}/shards", 4)
    back = spark.read.parquet(f"{scratch}/shards")
    key = lambda df: Counter((r.doc_id, r.text, r.ids) for r in df.collect())
    assert key(back) == key(odd_docs)


SECRET_PATTERNS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}


def test_secret_query_equals_plain_matching(spark, scratch):
    # Random digits and made-up credentials; long texts span several blocks of matches.
    rng = random.Random(7)
    bits = ["deadbeef", "0123456789abcdef", "é🙂", " ", "\n", "AKIA", "ABCDEFGH12", "password", "Api_Key", '" : "', "=", "hunter2hunter2", "xyz", "secret: abc"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    texts += [" ".join("%020x" % rng.getrandbits(80) for _ in range(n)) for n in (255, 256, 257, 1500)] + [None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for row in secret_scan.document_secrets(spark, scratch).collect():
        spans = []
        for number, (kind, (pattern, group, least)) in enumerate(SECRET_PATTERNS.items()):
            own = [m.span() for m in pattern.finditer(texts[row.doc_id] or "") if len(m.group(group)) >= least]
            assert row[f"n_{kind}"] == len(own)
            spans += [(start, number, f"{kind}:{start}:{end}") for start, end in own]
        strict = [name for _, _, name in sorted(spans)]
        assert row.base_sha256 == hashlib.sha256(",".join(strict).encode()).hexdigest()
        found = row.spans.split(",") if row.spans else []
        assert set(strict) <= set(found)
        # What the randomness tests add touches no other span.
        taken = [tuple(map(int, name.split(":")[1:])) for name in strict]
        for name in set(found) - set(strict):
            start, end = map(int, name.split(":")[1:])
            assert name.startswith("random") and not any(a < end and start < b for a, b in taken)


def test_tokens_that_touch_no_span(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(300):
        places = sorted(rng.sample(range(200), 2 * rng.randint(0, 8)))
        tokens = list(zip(places[::2], places[1::2]))
        rows.append((tokens, [(a, a + rng.randint(1, 30)) for a in rng.sample(range(200), rng.randint(0, 6))]))
    kind = "array<struct<start: bigint, end: bigint>>"
    found = spark.createDataFrame(rows, f"t {kind}, s {kind}").coalesce(1).select("t", "s", secret_scan.apart(F.col("t"), F.col("s")).alias("free")).collect()
    for row in found:
        assert sorted(map(tuple, row.free)) == [tuple(t) for t in row.t if not any(s.start < t.end and t.start < s.end for s in row.s)]


def test_blocks_of_near_copies_link_as_by_comparing_all_pairs():
    rng = np.random.default_rng(3)
    for trial in range(60):
        bases = [rng.choice(2000, 60, replace=False) for _ in range(3)]
        sets = []
        for _ in range(40):
            own = bases[rng.integers(0, 3)].copy()
            own[: rng.integers(0, 12)] = rng.integers(2000, 2020)
            sets.append(np.unique(own).astype(np.uint64))
        border = 40 if trial % 2 else 17
        label = list(range(40))
        for a in range(border):
            for b in range(0 if border == 40 else border, 40):
                common = len(np.intersect1d(sets[a], sets[b]))
                if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and label[a] != label[b]:
                    low, high = sorted((label[a], label[b]))
                    label = [low if x == high else x for x in label]
        assert similar_documents.link_blocks(sets[:border], sets[border:] or None, 80).tolist() == label


def test_one_row_stays_of_each_group_also_without_or_with_repeated_ids(spark):
    text = " ".join(f"w{k}" for k in range(60))
    near, other, third = text + " more", text.replace("w", "v"), text.replace("w", "u")
    rows = [(5, near), (7, text), (None, text), (None, other), (None, other), (9, third), (9, third), (9, other + " more"), (11, ""), (12, None), (12, None)]
    docs = spark.createDataFrame([(doc, text, 1) for doc, text in rows], "doc_id long, text string, component_id int")
    left = similar_documents.drop_similar(docs)
    assert left.columns == docs.columns
    found = [(row.doc_id, row.text) for row in left.collect()]
    kept_other = [row for row in found if row[1] in (other, other + " more")]
    assert len(kept_other) == 1
    assert sorted(map(str, set(found) - set(kept_other))) == sorted(map(str, {(5, near), (9, third), (11, ""), (12, None)}))
    assert len(found) == 5
    alone = docs.where("doc_id in (5, 7, 11)")
    assert sorted(row.doc_id for row in similar_documents.drop_similar(alone).collect()) == [5, 11]


def test_different_texts_of_one_id_are_in_one_component(spark):
    one, two = (" ".join(f"{c}{k}" for k in range(40)) for c in "ab")
    docs = spark.createDataFrame([(3, one), (3, two), (4, two), (2, one + " end"), (8, "else")], "doc_id long, text string")
    found = {(row.doc_id, row.component_id) for row in similar_documents.similar_documents(docs).collect()}
    assert found == {(3, 2), (4, 2), (2, 2), (8, 8)}


def test_personal_data_query_equals_plain_matching(spark, scratch):
    """Digests and counts against the patterns applied one match at a time, over random strings of their characters."""
    rng = random.Random(11)
    texts = ["".join(rng.choice("01247 .+-()@a%") for _ in range(rng.randint(0, 80))) for _ in range(3000)]
    # Made-up contact data between random characters.
    texts += [None, "", "a@b.c " * 3000, *(t + " +1 202 555 0100 x@y.org 10.1.2.3 4111 1111 1111 1111 " + t for t in texts[:300])]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")

    def luhn(digits):
        return sum(int(c) if k % 2 == 0 else sum(map(int, str(2 * int(c)))) for k, c in enumerate(reversed(digits))) % 10 == 0

    digits = lambda body: re.sub("[^0-9]", "", body)
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda body: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda body: all(int(part) <= 255 for part in body.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda body: 13 <= len(digits(body)) <= 19 and luhn(digits(body))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda body: 9 <= len(digits(body)) <= 15),
    )
    found = {row.doc_id: row for row in personal_data.personal_data(spark, scratch).collect()}
    assert len(found) == len(texts)
    for doc, text in enumerate(texts):
        spans = [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(rule, text or "") if good(m[0])] for kind, rule, good in rules]
        row, flat = found[doc], [span for each in spans for span in each]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(each) for each in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(flat).encode()).hexdigest()
        assert set(flat) <= set(row.spans.split(",")) | {""}


def test_language_sample_is_bounded_in_all(spark):
    rows = [(k, f"text {k}", "main" if k % 3 else f"rare{k % 60}") for k in range(3000)]
    docs = spark.createDataFrame([*rows, *rows[:50], (None, "x", "main"), (5, None, "main"), (6, "x", None)], "doc_id long, text string, lang string")
    count = lambda *limits: {row.known: row["count"] for row in languages.training_rows(docs, *limits).groupBy("known").count().collect()}
    assert count(40, 20_000) == {"main": 40, **{f"rare{k}": 40 for k in range(0, 60, 3)}}
    assert sum(count(40, 210).values()) == 210
    assert count(40, 5) == {"main": 1, "rare0": 1, "rare12": 1, "rare15": 1, "rare18": 1}


def test_dropping_similar_documents_shuffles_no_text(spark):
    """The texts are made up for the test."""
    from groovebase.llm.similar_documents import drop_similar

    texts = [" ".join(f"w{n}x{k}" for k in range(60)) for n in range(20)]
    docs = spark.createDataFrame([(n, text) for n, text in enumerate([*texts, texts[3] + " end"])], "doc_id long, text string")
    kept = drop_similar(docs)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))
