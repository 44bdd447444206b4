"""Personal data in text: exact formats, plus look-alikes that a boosted model accepts.

Formats with a fixed definition (e-mail, IP address, payment card, phone) are always found.
Looser generators propose further spans, which may overlap.  Boosted trees score each by its
format and context.  They learn from the corpus itself: spans in an exact format are known to
be personal, and are shown to the trees rewritten the way people also write them, so that no
sign of the exact format tells them apart; proposals that nothing around them calls personal
stand for the rest.  The threshold is set so that most of the rewritten ones in a held-back
part would pass.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartscope.llm.storage import checkpointed

KINDS = ("email", "ip", "card", "phone")

EXACT = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    # Starting inside a run of digits could find nothing that starting before it does not.
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

# Anything that might be personal data of the kind; an exact span is one of these or near to one.
# Addresses are looked for from their sign outwards, see ``_loose_emails``.
LOOSE = {
    "ip": re.compile(r"[0-9]{1,3}(?:[.,][0-9]{1,3}){3}(?![0-9])|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){4,7}"),
    "card": re.compile(r"(?<![0-9A-Za-z])[0-9]{4}(?:[ .-]?[0-9]{2,6}){2,4}(?![0-9A-Za-z])"),
    "phone": re.compile(r"(?<![0-9A-Za-z])(?:\+|00|\()?[0-9][0-9 ()./-]{5,}[0-9](?![0-9A-Za-z])"),
}

_AT = re.compile(r" ?(?:@|\[at\]|\(at\)) ?")
_NO_ADDRESS = re.compile(r"[\s@<>\"'(),;]")
_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_CONTEXT = re.compile(r"(?i)(?:mail|contact|tel|phone|call|fax|mobile|card|visa|pay|address|ip|host)\W*\Z")

# Labelled spans that one task of the training handles.
SPANS_PER_TASK = 100_000
# Share of known personal spans that must score above the threshold.
KNOWN_PASS = 0.95

_SPANS = "doc_id long, kind string, start int, end int, exact boolean, label double, features array<double>"


def luhn(digits: str) -> bool:
    """The check that the last digit of a card number completes."""
    doubled = (int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits)))
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def _valid(kind: str, span: str) -> bool:
    if kind == "ip":
        parts = [part.lstrip("0") for part in span.split(".")]
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    digits = re.sub("[^0-9]", "", span)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the e-mail format, found from each @ outwards, so long texts take one pass."""
    done = 0
    while (at := text.find("@", done)) >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        found = EXACT["email"].match(text, start) if start < at else None
        if found:
            yield found.span()
        done = found.end() if found else at + 1


def _loose_emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans around each sign for "at", as far as no character ends an address, in one pass."""
    done = 0
    for sign in _AT.finditer(text):
        start = sign.start()
        if start < done:
            continue
        while start > done and not _NO_ADDRESS.match(text, start - 1):
            start -= 1
        done = sign.end()
        if start < sign.start() and not _NO_ADDRESS.match(text, done) and done < len(text):
            after = _NO_ADDRESS.search(text, done)
            done = after.start() if after else len(text)
            yield start, done


def _proposals(text: str, exact: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of looser forms that no exact span overlaps."""
    starts, ends = [], []
    for _, start, end in sorted(exact, key=lambda s: s[1]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    loose = [("email", *s) for s in _loose_emails(text)]
    loose += [(kind, *m.span()) for kind, pattern in LOOSE.items() for m in pattern.finditer(text)]
    for kind, start, end in loose:
        before = bisect_left(starts, end)  # the exact spans that start before this one ends
        if not before or ends[before - 1] <= start:
            yield kind, start, end


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, leftmost and without overlap within a kind."""
    spans = [("email", *s) for s in _emails(text)]
    for kind in KINDS[1:]:
        spans += [(kind, *m.span()) for m in EXACT[kind].finditer(text) if _valid(kind, m[0])]
    return spans


def _rewritten(kind: str, span: str) -> str:
    """An exact span in one of the looser forms of its kind, always the same one for a span."""
    way = crc32(span.encode())
    if kind == "email":
        return span.replace("@", (" [at] ", "[at]", " (at) ", "(at)", " @ ")[way % 5])
    numbers = re.findall("[0-9]+", span)
    if kind == "ip":
        a, b, c, d = (int(n) for n in numbers)
        # The address of the same host in IPv6 (6to4), in short and in full.
        return (",".join(numbers), f"2002:{a:02x}{b:02x}:{c:02x}{d:02x}::{d:x}",
                f"2002:{a:02x}{b:02x}:{c:02x}{d:02x}:{a:x}:{b:x}:{c:x}:{d:x}:1")[way % 3]
    digits = "".join(numbers)
    if kind == "card":
        return (" ", ".", "-", "")[way % 4].join(digits[i:i + 4] for i in range(0, len(digits), 4))
    local = digits[2:]  # without the country's code, which has about two digits
    gap = (" ", "-", "/")[way // 4 % 3]
    return (f"0{local[:3]}{gap}{local[3:]}", f"({local[:3]}) {local[3:6]}{gap}{local[6:]}",
            f"00{digits[:2]} {local[:3]}{gap}{local[3:]}", f"{local[:3]}{gap}{local[3:6]}{gap}{local[6:]}")[way % 4]


def _known_features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Features of an exact span as if it stood there rewritten."""
    before, span = text[max(0, start - 20):start], _rewritten(kind, text[start:end])
    return _features(before + span + text[end:end + 1], kind, len(before), len(before) + len(span))


def _sound(kind: str, span: str, groups: list[str]) -> bool:
    """Whether the values could be real, however they are written."""
    digits = "".join(groups)
    if kind == "email":
        return "." in re.split(r"@|[\[(]at[\])]", span)[-1].strip(".")
    if kind == "ip":
        return ":" in span or all(int(g) <= 255 for g in groups)
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 7 <= len(digits) <= 15


def _features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format, soundness and context; the last one tells whether a word before calls the span personal."""
    span = text[start:end]
    digits = sum(c.isdigit() for c in span)
    groups = re.findall("[0-9]+", span)
    before, after = text[max(0, start - 1):start], text[end:end + 1]
    return [
        float(KINDS.index(kind)), float(len(span)), float(digits), digits / len(span), float(len(groups)),
        float(max(map(len, groups), default=0)), float(span.count(".")), float(span.count("-")), float(span.count(" ")),
        float(span.startswith("+")), float("(" in span), float(span.count(":")), float(before.isalnum()), float(after.isalnum()),
        float(_sound(kind, span, groups)), float(before in "\"'=:/"), float(bool(_CONTEXT.search(text[max(0, start - 20):start]))),
    ]


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digit_or_at = re.compile("[0-9@]|[\\[(]at[\\])]")
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            text = text.as_py() or ""
            if not digit_or_at.search(text):
                continue
            doc_id, exact = doc_id.as_py(), exact_spans(text)
            rows += [(doc_id, *s, True, 1.0, _known_features(text, *s)) for s in exact]
            for kind, start, end in _proposals(text, exact):
                features, span = _features(text, kind, start, end), text[start:end]
                # Sound addresses and spans called personal may well be: they teach nothing.
                open_ = features[-1] or (kind == "email" or ":" in span) and _sound(kind, span, [])
                rows.append((doc_id, kind, start, end, False, None if open_ else 0.0, features))
        columns = list(zip(*rows, strict=True)) or [[]] * 7
        kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.float64(), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         ["doc_id", "kind", "start", "end", "exact", "label", "features"])


def _accepted(spans: DataFrame) -> DataFrame:
    """Spans in an exact format, and proposals that the boosted trees score above the threshold.

    Every labelled span takes part: half of them, by their hash, train the trees, and the known
    personal ones of the other half set the threshold.
    """
    known = spans.where("label is not null")
    sizes = dict(known.groupBy("label").count().collect())
    # Both labels weigh the same, however many spans each has.
    weight = sum(sizes.values()) / 2 / F.when(F.col("label") == 1, sizes.get(1.0, 1)).otherwise(sizes.get(0.0, 1))
    half = F.pmod(F.xxhash64("doc_id", "start", "kind", "end"), F.lit(1_000_000_007)) % 2
    labelled = (
        known.coalesce(4 + sum(sizes.values()) // SPANS_PER_TASK)
        .select("label", weight.alias("weight"), half.alias("half"), array_to_vector("features").alias("vector"))
    )
    fit, held = labelled.where("half = 0"), labelled.where("half = 1 and label = 1")
    if fit.select("label").distinct().count() < 2 or held.isEmpty():
        return spans.where("exact")
    model = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=8, maxDepth=3, seed=7).fit(fit)
    score = vector_to_array("probability")[1]
    threshold = model.transform(held).select(F.percentile(score, F.lit(1 - KNOWN_PASS))).first()[0]
    threshold = max(threshold, 0.5)
    scored = model.transform(spans.where("not exact").withColumn("vector", array_to_vector("features")))
    more = scored.where(score >= threshold).select(spans.columns)
    # Of proposals that overlap, directly or through others, the longest stands.
    order = Window.partitionBy("doc_id").orderBy("start", "end", "kind")
    apart = F.col("start") >= F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    longest = F.max_by(F.struct(*spans.columns), F.struct(F.col("end") - F.col("start"), -F.col("start"), "kind"))
    more = (
        more.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(order))
        .groupBy("doc_id", "place").agg(longest.alias("span")).select("span.*")
    )
    return spans.where("exact").unionByName(more)


def personal_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``found``, an array of its spans.

    A span has start and end (code points, end exclusive), rank (place of its kind in
    ``KINDS``), kind and exact (an exact format, rather than a proposal accepted by the
    model), in this order.  Null and empty texts have none.  Rows without doc_id get none;
    rows that repeat a doc_id share their spans.
    """
    spans = checkpointed(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(_propose, _SPANS))
    rank = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    found = _accepted(spans).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", rank.alias("rank"), "end", "kind", "exact"))).alias("found"))  # of one text
    return docs.select("doc_id").join(found, "doc_id", "left").withColumn(
        "found", F.coalesce("found", F.array().cast(found.schema["found"].dataType)))
