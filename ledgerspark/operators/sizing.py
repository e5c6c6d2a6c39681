"""Broadcasting a join side only after its size is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.ledger import origin_of

# Rows below which a lookup side is broadcast to every task instead of shuffled.
BROADCAST_ROWS = 100_000

# Tasks over which the rows of one key are spread when its lookup is too large to broadcast.
SPREAD = 32

# Whether an unchanged extract file (by its origin) is under a bound, once counted.
_SMALL: dict[tuple, bool] = {}


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, derived_from=None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    Counted once per unchanged extract file when ``df`` is an extract as read, or when it is
    derived by a fixed rule from the extract ``derived_from`` (the rule's name is part of the
    key, as ``(rule, extract frame)``).
    """
    if derived_from is not None:
        rule, source = derived_from
        origin = origin_of(source)
        origin = None if origin is None else (rule,) + origin
    else:
        origin = origin_of(df)
    key = (origin, max_rows)
    if origin is not None and key in _SMALL:
        return _SMALL[key]
    small = df.count() <= max_rows
    if origin is not None:
        _SMALL[key] = small
    return small


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS,
                       derived_from=None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count is one small job over the lookup side, made once per unchanged extract file when
    ``df`` is one as read. Beyond the bound the join stays a shuffle
    join, which adaptive execution can still split when a key is skewed. Broadcasting a small
    side keyed by something as coarse as an organisation keeps the large side from being
    shuffled by that key, where a few keys would hold most rows.
    """
    return F.broadcast(df) if is_small(df, max_rows, derived_from) else df


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], few: bool, spread_by: str,
                how: str = "left") -> DataFrame:
    """``rows`` joined to ``lookup``, which has at most one row per ``keys`` and is ``few`` rows or many.

    One key may carry a large share of the rows. A lookup of few rows is broadcast; one of many is
    repeated under ``SPREAD`` salts, and each row meets the copy that ``spread_by`` picks. Keys and
    salt form one key: as columns of their own, a side already dealt by the keys would stay so, and
    the salt would spread nothing. The copies are always shuffled: Spark estimates them by the size
    of the lookup's file and would send them whole to the driver and to every executor.
    """
    if few:
        return rows.join(F.broadcast(lookup), keys, how)
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long")))
    found = [c for c in lookup.columns if c not in keys]
    copies = (lookup.dropna(subset=keys).withColumn("_salt", salts)
              .select(F.struct(*keys, "_salt").alias("_key"), *found).hint("merge"))
    salt = F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("long").alias("_salt")
    return (rows.withColumn("_key", F.struct(*keys, salt)).join(copies, "_key", how)
            .select(*keys, *[c for c in rows.columns if c not in keys], *found))
