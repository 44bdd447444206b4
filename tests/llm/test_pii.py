"""Exact formats against plain search, and texts that once took time with the square of their length.

All personal data below is made up.
"""

import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier

from chartscope.llm.pii import _propose, exact_spans, personal_spans

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, span):
    digits = [int(c) for c in span if c.isdigit()]
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    if kind == "ip":
        return all(int(part) <= 255 for part in span.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def test_exact_spans_match_plain_search():
    rng = random.Random(12)
    parts = ["a.b", "@", "x-1.org", ".", "-", " ", "+", "(", ")", "4", "0", "12", "255", "300", "é", "日", "_", "%",
             "4000 0012 3456 7899", "+49 151 234567", "10.0.0.1", "me@host.net", "\n"]
    found = 0
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        expected = [(k, *m.span()) for k, p in FORMATS.items() for m in re.finditer(p, text) if fits(k, m[0])]
        assert exact_spans(text) == expected
        found += len(expected)
    assert found > 1000


@pytest.mark.parametrize("text", ["aB3" * 300_000, "7" * 900_000, "x[at]y1" * 120_000, "1@" * 100_000, "1." * 100_000,
                                  "+1" + " " * 900_000 + "a1", "a1:" * 200_000, "数字1" * 200_000])
def test_long_texts_without_breaks_take_seconds(text):
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], ["doc_id", "text"])
    start = time.monotonic()
    list(_propose([batch]))
    assert time.monotonic() - start < 30


def test_trees_learn_from_every_labelled_span(spark, monkeypatch):
    learnt = []
    fit = GBTClassifier.fit
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, rows: learnt.append(rows.count()) or fit(self, rows))
    # Made up for the test: 24,000 addresses, each beside a number that nothing calls personal.
    lines = [" ".join(f"u{doc}x{i}@host.example is item 1234 {i % 90 + 10} 78" for i in range(600)) for doc in range(40)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert sum(len(r.found) >= 600 for r in personal_spans(docs).collect()) == 40
    assert learnt[0] > 0.48 * 2 * 24_000
