"""URL allow and block lists held in cascades of Bloom filters.

A Bloom filter never misses a listed key but lets some others pass.  A cascade adds a second
filter for exactly those others, a third for listed keys that the second wrongly holds, and
so on until a level lets nothing wrong pass.  Built over every key that the corpus can ask
about, the answer is exact for all of them, and pages are judged in the scan, without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.llm.storage import checkpointed

# Filter size and hash functions: about one foreign key in a hundred passes a level.
BITS_PER_KEY = 10
HASHES = 4
# Listed keys whose filters are sent to every executor (about 120 MB of bits).
MOST_KEYS = 100_000_000


@dataclass(frozen=True)
class Rule:
    """Pages below ``path`` on ``host`` and its subdomains; ``path`` starts with a slash."""

    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return self.host + self.path

    @property
    def shape(self) -> tuple[int, int]:
        """Labels of the host and length of the path: where a URL's key for this rule is cut."""
        return self.host.count(".") + 1, len(self.path)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _level_hash(key: Column, level: int) -> Column:
    """One hash for each level; the level comes first, so keys that collide in one differ in the next."""
    return F.xxhash64(F.lit(level), key)


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bits that stand for each hash: rows x ``HASHES``."""
    wide = hashes.astype(np.int64).view(np.uint64)
    low, high = wide & np.uint64(0xFFFFFFFF), (wide >> np.uint64(32)) | np.uint64(1)
    return (low[:, None] + high[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(bits)


def _holds(level: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = _positions(hashes, 8 * len(level))
    return (level[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)


def _bloom(keys: DataFrame, level: int, count: int) -> np.ndarray:
    """The filter of all ``keys``; tasks set their bits, and only distinct bytes reach the driver."""
    size = max(8, count * BITS_PER_KEY // 8 + 1)

    def bits(batches):
        for batch in batches:
            at = _positions(batch["hash"].to_numpy(), 8 * size).ravel()
            yield pd.DataFrame({"byte": (at >> np.uint64(3)).astype(np.int64), "bit": 1 << (at & np.uint64(7)).astype(np.int64)})

    hashed = keys.select(_level_hash(F.col("key"), level).alias("hash"))
    found = hashed.mapInPandas(bits, "byte long, bit long").groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas()
    filled = np.zeros(size, np.uint8)
    filled[found["byte"].to_numpy(np.int64)] = found["bits"].to_numpy(np.uint8)
    return filled


class BloomCascade:
    """Exact membership in ``listed`` for every key of ``universe`` (one column, ``key``, each)."""

    def __init__(self, spark: SparkSession, listed: DataFrame, universe: DataFrame):
        inside = checkpointed(listed.where("key is not null").distinct())
        outside = checkpointed(universe.where("key is not null").distinct().join(inside, "key", "left_anti"))
        self.levels: list[np.ndarray] = []
        count = inside.count()
        if count > MOST_KEYS:
            raise ValueError(f"{count} listed keys; filters for more than {MOST_KEYS} do not fit an executor")
        while count:
            self.levels.append(_bloom(inside, len(self.levels), count))
            passed = self._passing(outside, len(self.levels) - 1)
            inside, outside = checkpointed(passed), inside
            count = inside.count()
        self._sent = spark.sparkContext.broadcast(self.levels)

    def _passing(self, keys: DataFrame, level: int) -> DataFrame:
        bits = keys.sparkSession.sparkContext.broadcast(self.levels[level])

        @F.pandas_udf("boolean")
        def holds(hashes: pd.Series) -> pd.Series:
            return pd.Series(_holds(bits.value, hashes.to_numpy()))

        return keys.where(holds(_level_hash(F.col("key"), level)))

    def contains(self, key: Column) -> Column:
        """Whether the key is listed: the first level that rejects it tells."""
        if not self.levels:
            return F.lit(False)
        sent = self._sent

        @F.pandas_udf("boolean")
        def listed(*hashes: pd.Series) -> pd.Series:
            inside = np.zeros(len(hashes[0]), bool)
            open_ = np.ones(len(inside), bool)
            for number, (level, own) in enumerate(zip(sent.value, hashes, strict=True)):
                open_ &= _holds(level, own.to_numpy())
                inside[open_] = number % 2 == 0
            return pd.Series(inside)

        return listed(*[_level_hash(key, i) for i in range(len(self.levels))])


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """``pages`` (with a string ``url``) plus host, path, rule and verdict; same-named columns are replaced.

    A rule fits its host and all subdomains if the URL's path starts with the rule's; the
    longest that fits decides.  Without one, ``rule`` is null and the verdict ``otherwise``.
    A null URL, or one without ``://``, has an empty host and path and fits no rule.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    urls = pages.select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    shapes = sorted({r.shape for r in rules})
    keys = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)) for labels, length in shapes]
    if not keys:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    universe = urls.select(F.explode(F.array(*keys)).alias("key"))
    fits = []
    for verdict in sorted({r.verdict for r in rules}):
        listed = pages.sparkSession.createDataFrame([(r.key,) for r in rules if r.verdict == verdict], "key string")
        cascade = BloomCascade(pages.sparkSession, listed, universe)
        fits += [F.when(cascade.contains(key), F.struct(F.length(key).alias("length"), key.alias("rule"),
                                                        F.lit(verdict).alias("verdict"))) for key in keys]
    best = F.array_max(F.array(*fits))
    return urls.withColumn("best", best).select(
        *kept, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
