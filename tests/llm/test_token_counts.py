"""Token counts against the tokenizer library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from groovebase.llm import token_counts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="needs the tokenizer files in TOKENIZER_DIR")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of letters that are hard to lower-case, compose, split or merge, with the names of special tokens."""
    rng = random.Random(1)
    bits = ["a", "aa", "the", "ing", "ß", "İ", "ΑΣ", "é", "漢", "字", "🙂", "23", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", " ", "\n"]
    bits += ["\x00", "\x85", "!!", "...", "՘", "ᲊ", "࢏", "K", "가", "‍", "ÿ"]
    mixed = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    long = ["".join(rng.choice("abcdeilnorst") for _ in range(n)) for n in (50, 500, 3000)] + ["a" * 5001, "!" * 70_000, "ab" * 5000, "漢字" * 4000]
    return ["", *mixed, *long, *("a" * n for n in range(1, 40)), ("word " * 300_000)]


def test_counts_equal_the_library(spark, texts):
    library = Tokenizer.from_file(FILE)
    docs = spark.createDataFrame([(k, text, 5) for k, text in enumerate([*texts, None, texts[1]])], "doc_id long, text string, n_tokens int")
    found = {row.doc_id: (row.n_bytes, row.n_tokens) for row in token_counts.count_tokens(docs, FILE).collect()}
    expected = [(len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)) for text in texts]
    assert [found[k] for k in range(len(texts))] == expected
    assert found[len(texts)] == (0, 0) and found[len(texts) + 1] == expected[1]
    assert token_counts.count_tokens(docs.limit(0), FILE).count() == 0


def test_rank_by_rank_merging_gives_the_same(texts, monkeypatch):
    merges = token_counts.WordMerges(FILE)
    words = [word.encode() for text in texts[:500] + texts[-45:-1] for some in merges.words(text) for word in some]
    together = merges.count_words(words)
    monkeypatch.setattr(token_counts, "LONG_WORD", 1)
    assert (merges.count_words(words) == together).all()


def test_places_wait_when_a_merge_opens_an_earlier_one(monkeypatch):
    merges = token_counts.WordMerges.__new__(token_counts.WordMerges)
    merges.width, merges.keys, merges.order = 6, np.array([0 * 6 + 1, 2 * 6 + 0]), np.array([1, 0])
    merges.made, merges.same = np.array([3, 2]), np.array([False, False])
    merges.one_by_one = np.array([False, True])
    merges.inner = merges.final = np.arange(256) % 6
    # Letters 0 and 1 make 2; 2 and 0 make 3, with the lower rank: 0 1 0 1 becomes 2 0 1, then 3 1.
    word = bytes([0, 1, 0, 1])
    assert merges.count_words([word, word[:2]]).tolist() == [2, 1]
    monkeypatch.setattr(token_counts, "LONG_WORD", 1)
    assert merges.count_words([word, word[:2]]).tolist() == [2, 1]
