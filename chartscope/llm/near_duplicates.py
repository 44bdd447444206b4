"""Near-duplicate documents: MinHash signatures, joined through an inverted list per coordinate.

1.  Every text gets its set of five-word shingles and a signature of 64 minimum hashes.
    Texts with equal sets stand for each other from here on, so a text copied a million
    times is one entry.
2.  Each entry is posted under every (coordinate, value) pair of its signature.  A list is
    kept in the order of the values that follow in the signature.  That order is the
    prefix: an entry meets the ones after it only while the prefixes agree, and skips the
    rest, so a list of a million entries that share one common passage costs as much as a
    million short lists.  Lists are cut into tasks by range and may be cut anywhere.
3.  Collisions seen under any coordinate are merged per pair, and pairs that agree in too
    few of the coordinates compared are dropped.
4.  In a crowded list, where entries have more look-alikes than they are compared with, the
    most central entry stands for the list: each entry is confirmed against the centre of its
    longest list.
5.  Of the other pairs a spanning forest is confirmed on their full sets.  Links make groups.
6.  Entries that most of their lists cut off from others, or whose pairs were refuted, may
    still link two groups.  Their sets are joined exactly: similar sets share one of their
    rarest elements, so each entry is posted under those, and meets whatever is of another
    group there.  No list is cut; bounds on what two sets can share leave few pairs to confirm.

Two entries above the similarity bound share about 48 lists.  They are compared if they come
near each other in one of them; in longer lists, the last step finds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartscope.llm.components import connected_components, spanning_forest
from chartscope.llm.shingles import min_hashes, shingle_hashes, text_slices
from chartscope.llm.storage import checkpointed

SIMILAR_PERCENT = 75
COORDINATES = 64
# Bytes of the prefix: one for each of the next seven coordinates.
PREFIX = 7
# How many entries ahead in a list an entry is compared with, and how many prefix bytes must agree.
AHEAD = 16
LEAST_PREFIX = 3
# Share of the compared coordinates in which a pair must agree to be confirmed on full sets.  Of
# pairs at the similarity bound, fewer than one in 100,000 agree in less than half of all 64.
LEAST_AGREEMENT = 0.5
# Similar entries that never met were cut off in all lists they share, so in at least this many.
LEAST_CUT = COORDINATES // 2
# Ways each crowded list is split when its entries meet its centre.
LIST_SALTS = 16
# 64-bit words of the bitmap that bounds how much two sets differ.
BITMAP_WORDS = 8
# The eighth byte orders by set size, in steps of an eighth of the largest ratio allowed.
_SIZE_STEPS = 8 / np.log(100 / SIMILAR_PERCENT)

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in text_slices(batch.column("text")):
            hashes, rows = shingle_hashes(texts)
            signatures = iter(min_hashes(hashes, rows, COORDINATES))
            size, set_a, set_b, signature = [], [], [], []
            for i in range(len(texts)):
                own = np.unique(hashes[rows[i]:rows[i + 1]])
                size.append(len(own))
                set_a.append(int(own.sum().astype(np.int64)) if len(own) else None)
                set_b.append(int(np.bitwise_xor.reduce(own * (own | np.uint64(1))).astype(np.int64)) if len(own) else None)
                signature.append(next(signatures).tobytes() if len(own) else None)
            ids = batch.column("doc_id").slice(start, len(texts))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(size, pa.int64()), pa.array(set_a, pa.int64()), pa.array(set_b, pa.int64()),
                 pa.array(signature, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(list, prefix, doc_id) of every coordinate; list holds the coordinate and its value."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        if not len(ids):
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32)
        values = values.reshape(-1, COORDINATES)
        sizes = np.log(batch.column("n_shingles").to_numpy()) * _SIZE_STEPS
        sizes = np.minimum(sizes, 65535).astype(np.uint64) & np.uint64(255)
        for k in range(COORDINATES):
            prefix = np.zeros(len(ids), np.uint64)
            for i in range(1, PREFIX + 1):
                prefix = prefix << np.uint64(8) | (values[:, (k + i) % COORDINATES] & 255).astype(np.uint64)
            prefix = prefix << np.uint64(8) | sizes
            posted = (np.int64(k) << 32) + values[:, k].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(posted), pa.array(prefix.view(np.int64)), pa.array(ids)], ["list", "prefix", "doc_id"])


def _collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that meet in a sorted list: coordinates that agree and coordinates compared, as bits.

    An entry whose list goes on beyond ``AHEAD`` is listed without a partner, with the list's
    coordinate.  If it would have agreed with the entry there, it is listed again, with its list
    and how many entries were seen in it.
    """
    held = [np.zeros(0, np.int64)] * 3
    done = 0
    for batch in batches:
        new = [batch.column(c).to_numpy() for c in ("list", "prefix", "doc_id")]
        lists, prefixes, ids = (np.concatenate(x) for x in zip(held, new, strict=True))
        done = len(held[0])
        held = [x[-AHEAD - 1:] for x in (lists, prefixes, ids)]
        parts = np.ascontiguousarray(prefixes).view(np.uint8).reshape(-1, 8)
        found = []
        for step in range(1, AHEAD + 2):
            later = np.arange(max(done, step), len(lists))
            later = later[lists[later] == lists[later - step]]
            if step > AHEAD:
                cut = np.concatenate([later, later - step])
                found.append([ids[cut], None, (np.uint64(1) << (lists[cut] >> 32).astype(np.uint64)).view(np.int64), None, None])
            same = parts[later, 1:] == parts[later - step, 1:]  # little endian: byte 0 is the size
            sizes = np.abs((parts[later, 0] - parts[later - step, 0]).view(np.int8))
            good = (same.sum(axis=1) >= LEAST_PREFIX) & (sizes <= 9) & (ids[later] != ids[later - step])
            later, same = later[good], same[good]
            if step > AHEAD:
                crowded = np.unique(np.concatenate([later, later - step]))
                seen = np.searchsorted(lists, lists[crowded], "right") - np.searchsorted(lists, lists[crowded])
                found.append([ids[crowded], None, seen, None, lists[crowded]])
                continue
            coordinate = (lists[later] >> 32).astype(np.uint64)
            agree = np.ones(len(later), np.uint64)
            for i in range(PREFIX):
                agree |= same[:, PREFIX - 1 - i].astype(np.uint64) << np.uint64(i + 1)
            seen = np.full(len(later), 2 ** (PREFIX + 1) - 1, np.uint64)
            turn = [x << coordinate | x >> (np.uint64(63) - coordinate) >> np.uint64(1) for x in (agree, seen)]
            one, two = ids[later - step], ids[later]
            found.append([np.minimum(one, two), np.maximum(one, two), *(x.view(np.int64) for x in turn), None])
        for columns in found:
            rows = len(columns[0])
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(rows, pa.int64()) if c is None else pa.array(c, pa.int64()) for c in columns],
                ["u", "v", "agree", "seen", "list"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full sets, as sorted 32-bit hashes, and bitmaps of them.

    A bit tells whether an odd number of elements fall on it, so two bitmaps differ in no more
    bits than their sets differ in elements.
    """
    bits = 64 * BITMAP_WORDS
    for batch in batches:
        for start, texts in text_slices(batch.column("text")):
            hashes, rows = shingle_hashes(texts)
            sets = [np.unique(hashes[a:b] >> np.uint64(32)).astype(np.uint32) for a, b in zip(rows[:-1], rows[1:], strict=True)]
            maps = [np.packbits(np.bincount(s % bits, minlength=bits) & 1).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, len(texts)), pa.array([s.tobytes() for s in sets], pa.binary()),
                 pa.array(maps, pa.list_(pa.int64()))], ["doc_id", "hashes", "bitmap"])


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, size, element) of every element of the full sets."""
    for batch in batches:
        for start, sets in text_slices(batch.column("hashes")):
            sizes = np.array([len(s.as_buffer()) // 4 for s in sets])
            elements = np.frombuffer(b"".join(sets.to_pylist()), np.uint32).astype(np.int64)
            rows = batch.column("row").slice(start, len(sets)).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(rows, sizes)), pa.array(np.repeat(sizes, sizes)), pa.array(elements)], ["row", "size", "element"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, two in zip(batch.column("one"), batch.column("two"), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (one, two))
            both = np.sort(np.concatenate([a, b]))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * shared >= SIMILAR_PERCENT * (len(both) - shared))
        yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))


def _split_up(tried: DataFrame, groups: DataFrame) -> DataFrame:
    """The nodes (doc_id) of whatever ``tried`` connects, where refuted pairs leave more than one group."""
    nodes = (
        connected_components(tried).withColumnRenamed("component", "whole").join(groups, "node", "left")
        .select("node", "whole", F.coalesce("component", "node").alias("part"))
    )
    several = nodes.groupBy("whole").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least != most")
    return nodes.join(several, "whole", "left_semi").select(F.col("node").alias("doc_id"))


def _pairs_across(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """(u, v) of different groups whose sets may be similar: every pair that is, and few others.

    Elements are ordered from the rarest on.  Two similar sets lack at most a quarter of the
    larger one, so they share an element of its first quarter, with enough elements left behind it.
    """
    elements = sets.select("row", "hashes").mapInArrow(_elements, "row long, size long, element long")
    counts = elements.groupBy("element").count().where("count > 1")
    shared = (
        elements.join(counts, "element").groupBy("row", "size")
        .agg(F.sort_array(F.collect_list(F.struct("count", "element"))).alias("shared"))  # of one text
    )
    # Elements of one set only come first and meet nobody.
    postings = (
        shared.select("row", "size", (F.col("size") - F.size("shared")).alias("alone"), F.posexplode("shared").alias("at", "by"))
        .select("row", "by.element", "size", (F.col("size") - F.col("alone") - F.col("at")).alias("left"))
        .where(100 * F.col("left") >= SIMILAR_PERCENT * F.col("size"))
    )
    members = sets.select("row", F.col("doc_id").alias("node"), "bitmap").join(groups, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    postings = checkpointed(postings.join(members.select("row", "node", "component"), "row"))
    # Within a list, the members of its largest group need only meet the others.
    lists = (
        postings.groupBy("element", "component").count()
        .groupBy("element").agg(F.max(F.struct("count", "component")).component.alias("main"), F.count("*").alias("groups"))
        .where("groups > 1").select("element", "main")
    )
    met = postings.join(lists, "element").join(members.select("row", "bitmap"), "row")
    one, two = met.where("component != main").alias("one"), met.alias("two")
    both = F.col("one.size") + F.col("two.size")
    differ = sum(F.bit_count(F.col("one.bitmap")[i].bitwiseXOR(F.col("two.bitmap")[i])) for i in range(BITMAP_WORDS))
    similar = (
        (F.col("one.element") == F.col("two.element")) & (F.col("one.component") != F.col("two.component"))
        & ((F.col("two.component") == F.col("two.main")) | (F.col("one.node") < F.col("two.node")))
        & ((100 + SIMILAR_PERCENT) * F.least("one.left", "two.left") >= SIMILAR_PERCENT * both)
        & ((100 + SIMILAR_PERCENT) * differ <= (100 - SIMILAR_PERCENT) * both)
    )
    return one.join(two, similar).select(F.col("one.node").alias("u"), F.col("two.node").alias("v")).distinct()


def _centre_links(crowded: DataFrame, confirmed: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Confirmed links between the entries of crowded lists (list, node, seen) and central ones.

    An entry is the more central the more entries all of its lists hold.  Each is tried with the
    most central entry of its longest list, so there are no more pairs than entries.
    """
    weight = F.sum("seen").over(Window.partitionBy("node"))
    posted = checkpointed(crowded.select("list", "node", "seen", weight.alias("weight")))
    centres = posted.groupBy("list").agg(F.max(F.struct("weight", "node")).node.alias("centre"))
    longest = posted.groupBy("node").agg(F.max(F.struct("seen", "list")).list.alias("list"))
    every_salt = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LIST_SALTS - 1).cast("long")))
    salted = longest.withColumn("_salt", F.pmod(F.xxhash64("node"), F.lit(LIST_SALTS)))
    met = salted.join(centres.withColumn("_salt", every_salt), ["list", "_salt"]).where("node != centre")
    return confirmed(met.select(F.col("node").alias("u"), F.col("centre").alias("v")))


def linking_pairs(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """(u, v) of entries with similar shingle sets: enough pairs to connect all that are."""
    postings = entries.select("doc_id", "n_shingles", "signature").mapInArrow(
        _postings, "list long, prefix long, doc_id long")
    met = (
        postings.repartitionByRange("list", "prefix").sortWithinPartitions("list", "prefix", "doc_id")
        .mapInArrow(_collisions, "u long, v long, agree long, seen long, list long")
    )
    share = F.bit_count("agree") / F.bit_count("seen")
    seen = checkpointed(
        met.groupBy("u", "v", "list").agg(F.bit_or("agree").alias("agree"), F.bit_or("seen").alias("seen"))
        .select("u", "v", "list", "agree", share.alias("share"))
        .where(F.when(F.col("v").isNotNull(), F.col("share") >= LEAST_AGREEMENT)
               .otherwise(F.col("list").isNotNull() | (F.bit_count("agree") >= LEAST_CUT)))
    )
    candidates = seen.where("v is not null").select("u", "v", "share")
    ids = seen.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()
    sets = checkpointed(
        docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, hashes binary, bitmap array<long>")
        .withColumn("row", F.monotonically_increasing_id())
    )
    one = sets.select(F.col("doc_id").alias("u"), F.col("hashes").alias("one"))
    two = sets.select(F.col("doc_id").alias("v"), F.col("hashes").alias("two"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        full = pairs.join(one, "u").join(two, "v").select("u", "v", "one", "two")
        return checkpointed(full.mapInArrow(_confirm, "u long, v long"))

    central = _centre_links(seen.where("v is null and list is not null").select("list", F.col("u").alias("node"), F.col("agree").alias("seen")), confirmed)
    tried = checkpointed(spanning_forest(candidates, F.desc("share")))
    links = central.union(confirmed(tried))
    groups = connected_components(links)
    cut_off = seen.where("v is null and list is null").select(F.col("u").alias("doc_id"))
    unsettled = _split_up(tried.union(central), groups).union(cut_off).distinct()
    return links.union(confirmed(_pairs_across(sets.join(unsettled, "doc_id", "left_semi"), groups)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (the least doc_id reachable) and kept.

    ``docs`` has a long ``doc_id`` and a string ``text``; other columns are ignored.  Null
    and empty texts have no shingles, are linked with nothing and are kept.  A row without
    doc_id has no component and is kept.  Rows that repeat a doc_id count as one document
    and get the same component.
    """
    sketches = checkpointed(docs.select("doc_id", "text").mapInArrow(_sketch, _SKETCH))
    same_set = ["set_a", "set_b", "n_shingles"]
    entries = (
        sketches.where("doc_id is not null and n_shingles > 0").groupBy(*same_set)
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    )
    entries = checkpointed(entries)
    groups = connected_components(linking_pairs(docs, entries))
    leads = (
        entries.select(F.col("doc_id").alias("node"), *same_set).join(groups, "node", "left")
        .select(*same_set, F.coalesce("component", "node").alias("component_id"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        sketches.drop("signature").join(leads, same_set, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
