"""Sort keys for picking one row per group with a partial (map-side) aggregate.

Picking "the newest row" with `min_by(row, key)` keeps the work in a hash or sort
aggregate with map-side combine, so a hot group (a symbol held by many asset ids)
is reduced on every partition before the shuffle instead of landing in one task,
as a window over the whole group would.  Struct keys compare field by field,
ascending, so each descending field is encoded to sort ascending.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One above the largest int: a missing rank sorts after every real one.
RANK_MISSING = 2147483648


def rank_nulls_last(rank: str = "rank") -> Column:
    """Rank ascending with nulls last."""
    return F.coalesce(F.col(rank).cast("long"), F.lit(RANK_MISSING))


def text_nulls_last(name: str) -> Column:
    """A string ascending (code-point order) with nulls last."""
    return F.struct(F.col(name).isNull().alias("missing"), F.col(name).alias("value"))


def hex_descending(name: str = "_id") -> Column:
    """Reverses the order of lower-case hex ids of one length (object ids), so min picks the greatest."""
    return F.translate(F.lower(F.col(name)), "0123456789abcdef", "fedcba9876543210")


def time_descending(ts: str = "timestamp") -> Column:
    """Newest first."""
    return -F.unix_micros(F.col(ts))


def oldest_first(ts: str = "timestamp", with_storage_id: bool = True) -> Column:
    """Oldest instant, then lowest rank (nulls last), lowest id, greatest storage id."""
    fields = [F.unix_micros(F.col(ts)).alias("t"), rank_nulls_last().alias("r"), text_nulls_last("id").alias("i")]
    if with_storage_id:
        fields.append(hex_descending().alias("s"))
    return F.struct(*fields)


def newest_first(ts: str = "timestamp", with_storage_id: bool = True) -> Column:
    """Newest instant, then lowest rank (nulls last), lowest id, greatest storage id."""
    fields = [time_descending(ts).alias("t"), rank_nulls_last().alias("r"), text_nulls_last("id").alias("i")]
    if with_storage_id:
        fields.append(hex_descending().alias("s"))
    return F.struct(*fields)


def latest_write_first(ts: str = "timestamp") -> Column:
    """Newest instant, then the greatest storage id (the latest write)."""
    return F.struct(time_descending(ts).alias("t"), hex_descending().alias("s"))
