"""Language identification by the nearest of several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.llm.shingles import text_bytes, text_slices

BUCKETS = 4096
CENTROIDS = 3
# Labelled texts per language that the centroids are fitted on; document frequencies cover all.
FIT_TEXTS = 500
# A text is rejected when it is less than this share as near to its centroid as nearly all fit
# texts with as many distinct runs of letters; the longer a text, the nearer it usually is.
REJECT_SHARE = 0.62
NEARLY_ALL = 0.99
_RICHNESS = BUCKETS.bit_length() + 1
# Fit texts of one richness that set a bound of their own.
_LEAST_TEXTS = 10
UNKNOWN = "und"

_ROWS_AT_ONCE = 256


def _letters(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with Latin capitals made small and everything in ASCII but letters blank."""
    out = data.copy()
    out[(data >= 65) & (data <= 90)] += 32
    out[(data < 65) | ((data > 90) & (data < 97)) | ((data > 122) & (data < 128))] = 32
    capital = np.zeros(len(data), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    out[capital] += 32
    return out


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed runs of two, three and four bytes, a row for each text."""
    data, rows = text_bytes(texts)
    wide = _letters(data).astype(np.uint32)
    row = np.repeat(np.arange(len(texts)), np.diff(rows)) * BUCKETS
    out = np.zeros(len(texts) * BUCKETS, np.int64)
    gram = wide
    for n in (2, 3, 4):
        gram = gram[:-1] + (wide[n - 1:] << np.uint32(8 * (n - 1))) if len(gram) > 1 else gram[:0]
        inside = row[:len(gram)] == row[n - 1:n - 1 + len(gram)]
        blank = (gram & np.uint32(0xFFFF)) == 0x2020  # runs of blanks say nothing
        bucket = (gram * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(20)
        use = inside & ~blank
        out += np.bincount(row[:len(gram)][use] + bucket[use], minlength=len(out))
    return out.reshape(len(texts), BUCKETS)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    for start, part in text_slices(texts):
        for at in range(0, len(part), _ROWS_AT_ONCE):
            yield start + at, part.slice(at, _ROWS_AT_ONCE)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vectors; a text without any known run is all zeros."""
    out = np.log1p(counts, dtype=np.float32) * idf
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _richness(counts: np.ndarray) -> np.ndarray:
    """How many binary digits the number of distinct runs of each text has."""
    return np.frexp((counts > 0).sum(axis=1))[1]


def _bounds(near: np.ndarray, richness: np.ndarray) -> np.ndarray:
    """For each richness, what nearly all of its texts reach; with few texts, as for poorer ones."""
    bounds = np.zeros(_RICHNESS)
    for r in range(1, _RICHNESS):
        own = near[richness == r]
        bounds[r] = np.quantile(own, 1 - NEARLY_ALL) if len(own) >= _LEAST_TEXTS else bounds[r - 1]
    return bounds


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, docs = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for _, texts in _blocks(batch.column("text")):
            total += (gram_counts(texts) > 0).sum(axis=0)
            docs += len(texts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(-1, BUCKETS)), pa.array(np.concatenate([[docs], total]))], ["bucket", "docs"])


def _fit(idf: np.ndarray):
    """Spherical k-means over one language's texts, started from texts far apart."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(rows.sort_values("place")["text"], pa.string())
        parts = [(_vectors(counts, idf), _richness(counts)) for counts in (gram_counts(part) for _, part in _blocks(texts))]
        own, richness = (np.concatenate(x) for x in zip(*parts, strict=True))
        centres = own.mean(axis=0, keepdims=True)
        while len(centres) < min(CENTROIDS, len(own)):
            centres = np.vstack([centres, own[(own @ centres.T).max(axis=1).argmin()]])
        for _ in range(10):
            nearest = (own @ centres.T).argmax(axis=1)
            sums = np.stack([own[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        bounds = _bounds((own @ centres.T).max(axis=1), richness)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": [c.astype("<f4").tobytes() for c in centres],
                             "bounds": [bounds.tolist()] * len(centres)})

    return fit


@dataclass
class LanguageModel:
    """Centroids of the learned languages; predicts from the text alone."""

    idf: np.ndarray
    langs: list[str]
    centres: np.ndarray
    least: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """``docs`` (with a string ``text``) plus lang_pred, score and rejected; same-named columns are replaced.

        ``score`` is the cosine to the nearest centroid.  A null text or one without letters
        is ``und`` with score 0, and rejected; so is every text if no language was learned.
        Other texts get the nearest language, and are rejected if even that is too far away.
        """
        kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score", "rejected")]
        names = [f.name for f in kept]
        model = docs.sparkSession.sparkContext.broadcast((self.idf, np.array(self.langs, object), self.centres, self.least))

        def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            idf, langs, centres, least = model.value
            for batch in batches:
                for start, texts in _blocks(batch.column("text")):
                    rows = batch.slice(start, len(texts))
                    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                    lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                    rejected = np.ones(len(texts), bool)
                    if len(langs) and lettered.any():
                        counts = gram_counts(texts)
                        near = _vectors(counts, idf) @ centres.T
                        best = near.argmax(axis=1)
                        top = near.max(axis=1)
                        lang[lettered] = langs[best][lettered]
                        score[lettered] = np.clip(top, 0, 1)[lettered]
                        rejected = ~lettered | (top < least[best, _richness(counts)])
                    yield pa.RecordBatch.from_arrays(
                        [*rows.select(names).columns, pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)],
                        [*names, "lang_pred", "score", "rejected"])

        schema = docs.select(names).select(
            "*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("rejected")).schema
        return docs.mapInArrow(label, schema)


def learn_languages(labelled: DataFrame, fit_texts: int = FIT_TEXTS) -> LanguageModel:
    """Learn from rows with a ``doc_id``, a ``text`` and its ``lang``; rows with a null in the last two are skipped.

    Document frequencies are counted over all rows.  Centroids are fitted on about ``fit_texts``
    texts of each language, chosen by a hash of doc_id, so memory does not follow the input.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = dict(
        rows.select("text").mapInArrow(_document_frequencies, "bucket long, docs long")
        .groupBy("bucket").agg(F.sum("docs")).collect()  # BUCKETS + 1 rows
    )
    seen = np.array([counts.get(i, 0) for i in range(BUCKETS)])
    idf = np.log((1 + counts.get(-1, 0)) / (1 + seen)).astype(np.float32) + 0.1
    # Hashes are spread evenly, so a cut through their range leaves about as many texts as are
    # fitted on, and no task has to rank a language.
    share = F.least(F.lit(1.0), F.lit(float(fit_texts)) / F.count("*"))
    cuts = rows.groupBy("lang").agg(share.alias("share"))  # one row a language
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_007)) / F.lit(1e9 + 7)
    chosen = rows.withColumn("place", draw).join(F.broadcast(cuts), "lang").where("place < share").drop("share", "doc_id")
    fitted = chosen.groupBy("lang").applyInPandas(_fit(idf), "lang string, centre binary, bounds array<double>").toPandas()
    fitted = fitted.sort_values(["lang", "centre"])
    centres = np.array([np.frombuffer(c, "<f4") for c in fitted["centre"]], np.float32).reshape(-1, BUCKETS)
    bounds = np.array(fitted["bounds"].tolist(), float).reshape(-1, _RICHNESS)
    return LanguageModel(idf, fitted["lang"].tolist(), centres, REJECT_SHARE * bounds)
