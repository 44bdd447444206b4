"""Join helpers that decide broadcast by a measured size, never by hope.

The small side of the study's joins (seed tracks, the seed tracks' feature rows, cluster
labels) is bounded by the number of tracks one market charts in one year, not by the size
of the chart history.  It is measured all the same, in rows and bytes, and broadcast only
below both limits.  Nothing is cached: the next join reads the inputs as they are then.

Beyond the limits the join is salted, for a global hit can hold a large share of all chart
rows, which a plain hash partitioning would send to one task.  A sketch of the large side finds
such hot keys and their size.  Only they are split, in as many ways as their rows need: each of
their rows gets a salt derived from its content, and their partners are replicated once per salt,
so every row still meets every partner once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows under which a join side is shipped to every executor.  The feature rows of the
# study carry 24 short text columns, a few hundred bytes each, so this keeps broadcasts
# in the tens of megabytes.
DEFAULT_BROADCAST_ROWS = 200_000

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Rows of one key that a task takes before the key is split, and the most ways it is split.
ROWS_PER_SALT = 2_000_000
DEFAULT_SALTS = 4096

# Frequent keys looked for.  The sketch tracks ten times as many, so a key that it misses holds
# less than about one row in several thousand.
HOT_KEYS = 1000

SALT = "_salt"


def fits_broadcast(
    small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> bool:
    """Whether a join side is small enough, in rows and in bytes, for every executor."""
    if max_rows <= 0:
        return False
    width = F.lit(0)
    for name in small.columns:
        width = width + 8 + F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0))
    rows, size = small.agg(F.count(F.lit(1)), F.sum(width.cast("long"))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def bounded_side(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint when its measured size allows, else unchanged."""
    return F.broadcast(small) if fits_broadcast(small, max_rows) else small


def hot_keys(big: DataFrame, keys: list[str], salts: int, rows_per_salt: int) -> DataFrame:
    """(hash of the key, ways to split it) for the keys with more rows than one task should take.

    Worked out at once and not again: both sides of a join have to see the same numbers.  They
    are at most ``HOT_KEYS`` rows, however large the table.
    """
    sketch = F.call_function("approx_top_k", F.xxhash64(*keys), F.lit(HOT_KEYS), F.lit(10 * HOT_KEYS))
    frequent = big.agg(sketch.alias("frequent")).first()["frequent"] or []
    ways = [(r["item"], min(salts, -(-r["count"] // rows_per_salt))) for r in frequent if r["count"] > rows_per_salt]
    return big.sparkSession.createDataFrame(ways, "_key long, _ways long")


def salted_join(
    big: DataFrame, small: DataFrame, on, how: str = "inner", salts: int = DEFAULT_SALTS, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Equi-join that spreads the hot keys of ``big`` over several partitions.

    The salt is a hash of the whole large-side row, so it is the same on every retry; the
    small side carries every salt of a hot key once, so each large row finds each of its
    partners in exactly one salt bucket.  All other keys have the one salt 0.
    """
    if how not in ("inner", "left_semi", "left_anti", "left"):
        raise ValueError(f"salting keeps the small side on the right; {how!r} is not supported")
    keys = [on] if isinstance(on, str) else list(on)
    hot = F.broadcast(hot_keys(big, keys, salts, rows_per_salt))
    types = big.select(*keys).schema
    ways = F.coalesce("_ways", F.lit(1).cast("long"))
    salted_big = (
        big.withColumn("_key", F.xxhash64(*keys)).join(hot, "_key", "left")
        .withColumn(SALT, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), ways)).select(*big.columns, SALT)
    )
    # The sides may hold a key in different types, so it is hashed in that of the large side.
    spread_small = (
        small.withColumn("_key", F.xxhash64(*[F.col(k).try_cast(types[k].dataType) for k in keys])).join(hot, "_key", "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0).cast("long"), ways - 1))).select(*small.columns, SALT)
    )
    return salted_big.join(spread_small, keys + [SALT], how).drop(SALT)


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join a large side to a side whose size is checked before it is broadcast; beyond, salted."""
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return salted_join(big, small, on, how, salts) if salts > 1 else big.join(small, on, how)
