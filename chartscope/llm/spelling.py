"""Spelling variants of a corpus: words one edit apart, each led to its common form.

1.  Words are counted; those long and frequent enough are the vocabulary.
2.  The vocabulary fills Bloom filters, one range for each word length, in which a word sets
    its bits within one 64-bit block.
3.  Every word generates its edits as hashes and asks the filters about them.  Only edits
    that pass are spelled out and joined with the vocabulary, which removes the false ones.

Being one edit apart is mutual, so a word asks only about deletions and about replacements by
a later letter; the longer or earlier word of a pair finds the rest.  Filters beyond
``FILTER_BYTES`` are sent and asked in several passes, so a larger vocabulary costs more
passes, not more memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.llm.storage import checkpointed

LEAST_LENGTH = 6
LEAST_COUNT = 5
# How many times as frequent the common form of a word is, at least.
FORM_RATIO = 5

# Filters sent to the executors at once.
FILTER_BYTES = 32_000_000
_WORDS_PER_BLOCK = 2.5
_BLOCKS_PER_SLICE = 65_536
# Words from this length on share one filter.
_LONG = 48

# Distinct words a task counts before it passes them on.
_COUNTED_AT_ONCE = 400_000
_WORDS_PER_TASK = 20_000
_LETTERS_AT_ONCE = 500_000

# Letters are a-z and U+00C0 to U+00FF, one byte each in Latin-1; A-Z count as a-z.
LETTERS = bytes([*range(97, 123), *range(0xC0, 0x100)])
LETTERS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if b in LETTERS else 32 for b in range(256))

_CODE = np.random.default_rng(11).integers(1, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = np.uint64(pow(_STEP, -1, 2**64))


def letter_runs(text: str | None) -> list[bytes]:
    """The maximal runs of letters of a text, in Latin-1 and with A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS_ONLY).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            counts.update(letter_runs(text.as_py()))
            if len(counts) > _COUNTED_AT_ONCE:
                yield counted()
                counts.clear()
    yield counted()


def vocabulary(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words in the texts of ``docs`` that are long and frequent enough."""
    counts = docs.select("text").mapInArrow(_count, "word string, n long").where(F.length("word") >= least_length)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the words of one length, and their letters as a matrix; long words in small lots."""
    plain = np.array([w.encode("latin-1") for w in words.to_pylist()], object)
    lengths = np.array([len(w) for w in plain])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        lot = max(1, _LETTERS_AT_ONCE // int(length))
        for at in range(0, len(rows), lot):
            some = rows[at:at + lot]
            yield some, np.frombuffer(b"".join(plain[some]), np.uint8).reshape(len(some), length)


def _terms(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each letter adds to the hash of its word, and the factor of each place."""
    places = np.full(letters.shape[1], _STEP, np.uint64)
    places[0] = 1
    places = np.cumprod(places)
    return _CODE[letters] * places, places


class FilterLayout:
    """Where the filter blocks of each word length lie in one long row of blocks."""

    def __init__(self, words_by_length: dict[int, int]):
        self.blocks = np.zeros(_LONG + 1, np.uint64)
        for length, words in words_by_length.items():
            self.blocks[length] = 1 + int(words / _WORDS_PER_BLOCK)
        ends = np.cumsum(self.blocks)
        self.total = int(ends[-1])
        self.first = ends - self.blocks

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash and the bits that it sets there."""
        length = min(length, _LONG)
        mixed = hashes * np.uint64(0xD6E8FEB86659FD93)
        block = self.first[length] + ((mixed >> np.uint64(32)) * self.blocks[length] >> np.uint64(32))
        spread = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
        bits = np.zeros(len(hashes), np.uint64)
        for i in range(4):
            bits |= np.uint64(1) << (spread >> np.uint64(40 + 6 * i) & np.uint64(63))
        return block, bits


def _filter(words: DataFrame, layout: FilterLayout, first: int, end: int) -> np.ndarray:
    """Blocks ``first`` to ``end`` of the filters, put together from slices that tasks fill."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column("word")):
                block, bits = layout.place(_terms(letters)[0].sum(axis=1), letters.shape[1])
                here = (block >= first) & (block < end)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[here].astype(np.int64)) for x in (block // _BLOCKS_PER_SLICE, block % _BLOCKS_PER_SLICE, bits)],
                    ["slice", "block", "bits"])

    def filled(rows: pd.DataFrame) -> pd.DataFrame:
        blocks = np.zeros(_BLOCKS_PER_SLICE, np.int64)
        np.bitwise_or.at(blocks, rows["block"].to_numpy(), rows["bits"].to_numpy())
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "blocks": [blocks.tobytes()]})

    slices = words.mapInArrow(placed, "slice long, block long, bits long").groupBy("slice").applyInPandas(
        filled, "slice long, blocks binary").collect()
    blocks = np.zeros((-(-(end - first) // _BLOCKS_PER_SLICE), _BLOCKS_PER_SLICE), np.uint64)
    for number, filled_blocks in slices:
        blocks[number - first // _BLOCKS_PER_SLICE] = np.frombuffer(filled_blocks, np.uint64)
    return blocks.ravel()


def _edits(letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(new length, new letter or -1, rows, places, hashes) of deletions and of later letters."""
    terms, places = _terms(letters)
    whole = terms.sum(axis=1)
    if letters.shape[1] > 1:
        after = whole[:, None] - np.cumsum(terms, axis=1)
        shorter = whole[:, None] - terms - after + after * _STEP_BACK
        # Of equal letters in a row, deleting any gives the same word: the last one goes.
        single = np.ones(letters.shape, bool)
        single[:, :-1] = letters[:, :-1] != letters[:, 1:]
        rows, at = np.nonzero(single)
        yield letters.shape[1] - 1, -1, rows, at, shorter[rows, at]
    for letter in LETTERS:
        rows, at = np.nonzero(letters < letter)
        yield letters.shape[1], letter, rows, at, whole[rows] - terms[rows, at] + _CODE[letter] * places[at]


def _passing_edits(layout: FilterLayout, sent, first: int) -> Callable:
    """(word, n, near) of the edits that the filters hold, in each batch of words."""

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = sent.value
        for batch in batches:
            for rows, letters in _by_length(batch.column("word")):
                source, near = [], []
                for length, letter, row, at, hashes in _edits(letters):
                    if not layout.blocks[min(length, _LONG)]:
                        continue
                    block, bits = layout.place(hashes, length)
                    block -= np.uint64(first)  # blocks before the first wrap round to large numbers
                    inside = np.flatnonzero(block < len(blocks))
                    held = inside[blocks[block[inside]] & bits[inside] == bits[inside]]
                    for i, place in zip(row[held], at[held], strict=True):
                        word = letters[i].tobytes()
                        new = bytes([letter]) if letter >= 0 else b""
                        source.append(rows[i])
                        near.append((word[:place] + new + word[place + 1:]).decode("latin-1"))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(source, pa.int64())) for c in ("word", "n")), pa.array(near, pa.string())],
                    ["word", "n", "near"])

    return passing


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every pair of ``words`` (word, n) one edit apart, both ways round."""
    spark = words.sparkSession
    sizes = dict(words.groupBy(F.least(F.length("word"), F.lit(_LONG))).count().collect())
    words = words.repartition(1 + sum(sizes.values()) // _WORDS_PER_TASK, "word")
    layout = FilterLayout(sizes)
    step = max(1, FILTER_BYTES // 8 // _BLOCKS_PER_SLICE) * _BLOCKS_PER_SLICE
    found = spark.createDataFrame([], "word string, n long, near string")
    for first in range(0, layout.total, step):
        sent = spark.sparkContext.broadcast(_filter(words, layout, first, min(first + step, layout.total)))
        found = found.union(words.mapInArrow(_passing_edits(layout, sent, first), found.schema))
    pairs = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    ways = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                            F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends.  Each pass doubles the steps taken."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_groups(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Per word of the texts of ``docs``: word, form, root, n, n_near and form_n.

    Words are the maximal runs of the letters a-z and U+00C0 to U+00FF, A-Z taken as a-z, with
    at least ``least_length`` letters and ``least_count`` occurrences (``n``).  ``n_near`` is the
    number of such words that differ by one inserted, deleted or replaced letter.  ``form`` is the
    most frequent of these, of equally frequent ones the first in code-point order, if it is at
    least ``FORM_RATIO`` times as frequent as the word, otherwise null.  ``root`` is where
    following the forms ends, for a word without a form the word itself.  Null and empty texts
    have no words; repeated rows count each time; columns besides ``text`` are ignored.
    """
    words = checkpointed(vocabulary(docs, least_length, least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= FORM_RATIO * F.col("n")
    known = checkpointed(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"))
    )
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
