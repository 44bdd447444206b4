"""Spelling variants of made-up words, against a comparison of every two words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from chartscope.llm import spelling
from chartscope.llm.spelling import FilterLayout, spelling_groups

DOCS = "doc_id long, text string, word string, n string, near string"


def frame(spark, texts):
    """Documents of the given texts, with further columns named like those the operator makes."""
    return spark.createDataFrame([(i, t, "w", "n", "x") for i, t in enumerate(texts)], DOCS)


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(texts):
    runs = [r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = Counter("".join(c.lower() if c.isascii() else c for c in r) for r in runs)
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None
    rows = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n, len(near[w]), words.get(form[w]))
    return rows


@pytest.fixture(scope="module")
def texts():
    """Words, misspelled ones of several degrees and rare ones, spread over texts."""
    rng = random.Random(5)
    letters = "abcdeéøÀ"
    runs = []
    for _ in range(60):
        word = "".join(rng.choice(letters) for _ in range(rng.choice([5, 6, 7, 9, 70])))
        for n in (700, 130, 130, 26, 5, 4):
            runs += [word] * (n // len(word) + 1 if len(word) > 9 else n)
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at:],
                               word[:at] + rng.choice(letters) + word[at + 1:]])
    rng.shuffle(runs)
    gaps = [" ", ", ", "\n", "1", "日本", "'"]
    lots = [runs[i::40] for i in range(40)]
    made = ["".join(r.upper() * (rng.random() < 0.1) or r for r in (w + rng.choice(gaps) for w in lot)) for lot in lots]
    return [*made, None, "", "x" * 60_000, made[0]]


def as_rows(result):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in result.collect()}


def test_groups_match_comparing_every_two_words(spark, texts):
    expected = by_hand(texts)
    assert sum(bool(form and form != root) for form, root, *_ in expected.values()) > 3
    assert as_rows(spelling_groups(frame(spark, texts))) == expected


def test_filters_in_several_passes_give_the_same(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling, "_BLOCKS_PER_SLICE", 16)
    monkeypatch.setattr(spelling, "FILTER_BYTES", 8 * 32)
    monkeypatch.setattr(spelling, "_COUNTED_AT_ONCE", 50)
    assert as_rows(spelling_groups(frame(spark, texts))) == by_hand(texts)


def test_a_vocabulary_of_nothing_and_very_long_words(spark):
    assert spelling_groups(frame(spark, [])).count() == 0
    assert spelling_groups(frame(spark, [None, "", "12 34"])).count() == 0
    long = "abcdefghij" * 5_000
    rows = as_rows(spelling_groups(frame(spark, [" ".join([long] * 25), " ".join([long[1:]] * 5)])))
    assert rows == {long: (None, long, 25, 1, None), long[1:]: (long, long, 5, 1, 25)}


def test_few_absent_words_pass_the_filters():
    layout = FilterLayout({8: 100_000})
    rng = np.random.default_rng(2)
    hashes = rng.integers(0, 2**64, 300_000, dtype=np.uint64)
    block, bits = layout.place(hashes, 8)
    blocks = np.zeros(layout.total, np.uint64)
    np.bitwise_or.at(blocks, block[:100_000], bits[:100_000])
    held = blocks[block] & bits == bits
    assert held[:100_000].all() and held[100_000:].mean() < 0.01
