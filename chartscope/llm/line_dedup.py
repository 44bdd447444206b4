"""Lines that repeat across the corpus, word for word or with one word changed.

Two lines are within the edit bound if one word inserted, deleted or replaced turns one into
the other.  Then, and only then, they share a deletion variant: the line without its i-th
word equals the other without its i-th, or equals the other whole.  Variants travel as
hashes, and each group of equal variants needs only its earliest line, so no pairs are formed
however many lines share one.

Most lines have no partner.  With one edit at most, the first or the last half of the words
is untouched; only lines that share such a half with another line get variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.llm.shingles import mix, text_bytes, text_slices, word_hashes
from chartscope.llm.storage import checkpointed

# Lines with fewer words and also fewer bytes, white space aside, recur by chance and always stay.
LEAST_WORDS = 4
LEAST_BYTES = 10
# From this length on, one changed word leaves a line a repeat.
LEAST_WORDS_EDITED = 8

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


class _Lines:
    """All lines of a batch of texts, as word hashes with prefix sums.

    The hash of words a..b is the sum of word x base^(place - a) mod 2^64, read off the sums.
    """

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
        starts = lines.offsets.to_numpy() - lines.offsets[0].as_py()
        self.row = np.repeat(np.arange(len(texts)), np.diff(starts))
        self.number = np.arange(len(self.row)) - starts[self.row]
        self.text = lines.flatten()
        words, bounds = word_hashes(self.text)
        self.first, self.last = bounds[:-1], bounds[1:]
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), _BASE, np.uint64)]))
        self._back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), _INVERSE)]))
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers[:-1])]).astype(np.uint64)

    def solid_bytes(self) -> np.ndarray:
        """Bytes of each line without its white space."""
        data, bounds = text_bytes(self.text)
        solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
        return np.diff(np.concatenate([[0], np.cumsum(solid)])[bounds])

    def run(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self._sums[b] - self._sums[a]) * self._back[a]

    def without(self, line: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Hash of each line without the word at the given place of the batch."""
        a, b = self.first[line], self.last[line]
        return ((self._sums[word] - self._sums[a]) + (self._sums[b] - self._sums[word + 1]) * _INVERSE) * self._back[a]


def _keyed(hashes: np.ndarray, *more) -> pa.Array:
    """Hashes told apart by further numbers, such as a length or a place."""
    for x in more:
        hashes = mix(hashes + np.asarray(x).astype(np.uint64) * np.uint64(_BASE))
    return pa.array(hashes.view(np.int64))


def _list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in text_slices(batch.column("text")):
            lines = _Lines(texts)
            words = lines.last - lines.first
            use = np.flatnonzero((words >= LEAST_WORDS) | (lines.solid_bytes() >= LEAST_BYTES))
            a, b, n = lines.first[use], lines.last[use], words[use]
            columns = [_keyed(lines.run(a, b), n)]
            for shorter in (n, n - 1):  # the length of the shorter line of a pair
                half = shorter // 2
                columns += [_keyed(lines.run(a, a + half), shorter, 1), _keyed(lines.run(b - half, b), shorter, 2)]
            long_enough = pa.array(n >= LEAST_WORDS_EDITED)
            columns[1:] = [pc.if_else(long_enough, c, pa.scalar(None, pa.int64())) for c in columns[1:]]
            ids = batch.column("doc_id").take(pa.array(start + lines.row[use]))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(lines.number[use]), *columns], ["doc_id", "line", "hash", "h1", "h2", "h3", "h4"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every deletion variant of the wanted lines.

    Lines that agree without the word at the same place are one replacement apart; all of a
    group meet.  A line cut anywhere meets only whole lines (``meets_all``) in its group.
    """
    for batch in batches:
        for start, texts in text_slices(batch.column("text")):
            lines = _Lines(texts)
            asked = batch.column("wanted").slice(start, len(texts)).to_pylist()
            base = np.searchsorted(lines.row, np.arange(len(texts)))
            line = np.array([base[r] + k for r, own in enumerate(asked) for k in own], np.int64)
            a, b = lines.first[line], lines.last[line]
            n = b - a
            each = np.repeat(line, n)
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            cut = lines.without(each, lines.first[each] + place)
            shorter = np.repeat(n, n) - 1
            cuts, all_ = np.repeat(np.arange(len(line)), n), np.arange(len(line))
            for keys, of, meets_all, text in (
                (_keyed(cut, shorter, place + 1), cuts, True, None),
                (_keyed(cut, shorter), cuts, False, None),
                (_keyed(lines.run(a, b), n), all_, True, lines.text.take(pa.array(line)).cast(pa.string())),
            ):
                yield pa.RecordBatch.from_arrays(
                    [keys, batch.column("doc_id").take(pa.array(start + lines.row[line[of]])),
                     pa.array(lines.number[line[of]]), pa.array(np.full(len(of), meets_all)),
                     pa.nulls(len(of), pa.string()) if text is None else text],
                    ["variant", "doc_id", "line", "meets_all", "text"])


def _within_one_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose edit distance in words is above one."""
    for batch in batches:
        keep = []
        for one, two in zip(batch.column("text").to_pylist(), batch.column("near_text").to_pylist(), strict=True):
            a, b = (x.encode().lower().split() for x in (one, two))
            a, b = sorted((a, b), key=len)
            same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
            keep.append(len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:])
        yield batch.select(["first", "near"]).filter(pa.array(keep, pa.bool_()))


def _edited_lines(docs: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """(first, near): lines with an earlier line within the edit bound, and the earliest of those."""
    halves = lines.where("h1 is not null").select("hash", F.explode(F.array("h1", "h2", "h3", "h4")).alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a != b").select("half")
    partnered = halves.join(shared, "half", "left_semi").select("hash").distinct()
    wanted = checkpointed(
        firsts.join(partnered, "hash", "left_semi").groupBy("first.doc_id")
        .agg(F.collect_list("first.line").alias("wanted"))  # lines of one document
    )
    variants = docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(
        _variants, "variant long, doc_id long, line long, meets_all boolean, text string")
    place = F.struct("doc_id", "line")
    earliest = (
        variants.groupBy("variant").agg(
            F.min(place).alias("any"), F.min(F.when(F.col("meets_all"), place)).alias("whole"), F.max(place).alias("last"))
        .where("any != last").drop("last")
    )
    near = (
        variants.select("variant", "doc_id", "line", "meets_all").join(earliest, "variant")
        .select(place.alias("first"), F.when(F.col("meets_all"), F.col("any")).otherwise(F.col("whole")).alias("near"))
        .where("near < first").distinct()
    )
    texts = variants.where("text is not null")
    return (
        near.join(texts.select(place.alias("first"), "text"), "first")
        .join(texts.select(place.alias("near"), F.col("text").alias("near_text")), "near")
        .select("first", "near", "text", "near_text")
        .mapInArrow(_within_one_word, "first struct<doc_id: long, line: long>, near struct<doc_id: long, line: long>")
        .groupBy("first").agg(F.min("near").alias("near"))
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, kept_doc_id, kept_line, edited): every line that repeats an earlier one.

    Lines are numbered from 0 in texts cut at line feeds; earlier means a smaller doc_id, then
    a smaller number.  Case and white space are ignored.  Lines of fewer than ``LEAST_WORDS``
    words and ``LEAST_BYTES`` bytes never count as repeats, so a long line written without
    spaces does; those of ``LEAST_WORDS_EDITED`` words or more also do with one word changed
    (``edited``).  A line goes if any earlier line is within the bound, kept or not, so
    the result depends on no order of work.  Null and empty texts and rows without doc_id have
    no repeats; rows that repeat a doc_id count as one document.
    """
    lines = checkpointed(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        _list_lines, "doc_id long, line long, hash long, h1 long, h2 long, h3 long, h4 long"))
    firsts = lines.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("times"))
    kept = firsts.join(_edited_lines(docs, lines, firsts), "first", "left").where("times > 1 or near is not null")
    place = F.struct("doc_id", "line")
    return (
        lines.select("doc_id", "line", "hash").join(kept.select("hash", "first", "near"), "hash")
        .where((place != F.col("first")) | F.col("near").isNotNull())
        .withColumn("kept", F.coalesce("near", "first"))
        .select("doc_id", "line", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line"),
                F.col("near").isNotNull().alias("edited"))
        .distinct()
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``; a document left without any line goes.

    Other columns stay as they are, but ``n_chars``, where there is one, follows the text.
    Documents without repeats, null and empty texts among them, are returned unchanged.  So
    are rows that share a doc_id, for a line number does not tell which of them it means.
    """
    shared = docs.groupBy("doc_id").count().where("count > 1")
    gone = (
        repeated_lines(docs).join(shared, "doc_id", "left_anti")
        .groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))  # lines of one document
    )
    lines = F.split("text", "\n", -1)
    left = F.filter(lines, lambda x, i: ~F.array_contains("_gone", i.cast("long")))
    text = F.when(F.col("_gone").isNull(), F.col("text")).when(F.size(left) > 0, F.array_join(left, "\n"))
    cut = docs.join(gone, "doc_id", "left").withColumn("text", text).where("_gone is null or text is not null")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return cut.select(docs.columns)
