"""Secrets left in text: passwords, keys and tokens, found by one automaton for all rules.

Texts are read once, from the last byte to the first, so the combined automaton reports where
a match of each rule begins.  From the leftmost of these each rule's own automaton reads on to
the end of the match; the next one is looked for behind it.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.llm.automaton import Automaton
from chartscope.llm.shingles import text_slices


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like.

    Matches whose ``group`` (0 for all of it) is shorter than ``least`` characters are dropped,
    and what they cover is not searched again.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}"),
    # Formats that their issuers document: code hosting, chat and web tokens, key files, URLs with a login.
    Rule("repository", "gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("chat", "xox[abeoprs]-[A-Za-z0-9-]+", 20),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("key_file", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("login", r"://[^\s/:@\"'<>]+:[^\s/:@\"'<>]+@"),
)

# Matches nothing, so it ends a text and stands for characters that no rule asks for.
_BREAK = b"\0"
codecs.register_error("blank", lambda error: (_BREAK * (error.end - error.start), error.end))


class SecretScanner:
    """Finds the spans of ``rules`` in texts; built once and sent to the tasks."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.begins = Automaton([r.pattern for r in rules], backward=True)
        self.ends = [Automaton([r.pattern], anywhere=False) for r in rules]

    def spans(self, texts: list[str | None]) -> list[list[tuple[int, int, int]]]:
        """Per text (start, rule, end) in characters, in this order; leftmost and without overlap within a rule."""
        coded = [(t or "").encode("latin-1", "blank") for t in texts]
        data = _BREAK.join(coded)
        first = np.cumsum([0, *(len(c) + 1 for c in coded)])
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        places, bits = self.begins.hits(data)
        for number, rule in enumerate(self.rules):
            starts = places[bits >> number & 1 == 1]
            at = 0
            while at < len(starts):
                start = int(starts[at])
                end = self.ends[number].longest(data, start)
                row = int(np.searchsorted(first, start, side="right")) - 1
                if self._long_enough(rule, data[start:end]):
                    found[row].append((start - int(first[row]), number, end - int(first[row])))
                at = int(np.searchsorted(starts, end))
        return [sorted(spans) for spans in found]

    @staticmethod
    def _long_enough(rule: Rule, span: bytes) -> bool:
        if not rule.group:
            return len(span) >= rule.least
        match = re.fullmatch(rule.pattern, span.decode("latin-1"))
        return len(match[rule.group]) >= rule.least


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` (with a string ``text``) without the text, but with ``secrets``, an array of its spans.

    A span has start and end (code points, end exclusive) and the kind of its rule; spans are
    in order of start, then of the rules.  Matches of one rule do not overlap, those of two
    rules may.  Null and empty texts have none.  A column named ``secrets`` is replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "secrets")]
    sent = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))
    kinds = pa.array([r.kind for r in rules], pa.string())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                found = sent.value.spans(texts.to_pylist())
                starts, numbers, ends = np.array([s for spans in found for s in spans], np.int32).reshape(-1, 3).T
                spans = pa.StructArray.from_arrays(
                    [pa.array(starts), pa.array(ends), kinds.take(pa.array(numbers))], ["start", "end", "kind"])
                offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                own = batch.select(kept).slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.ListArray.from_arrays(offsets, spans)], [*kept, "secrets"])

    fields = docs.select(*kept, F.array().cast("array<struct<start:int,end:int,kind:string>>").alias("secrets"))
    return docs.select(*kept, "text").mapInArrow(scan, fields.schema)
