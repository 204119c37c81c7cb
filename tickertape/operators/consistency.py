"""Checks of the precomputed figures a snapshot carries against the stored history.

Rank, market cap and the 24-hour change arrive precomputed and are stored unchecked.
These operators recompute them from stored prices and supplies and report the rows
that disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.operators.history import one_per_key
from tickertape.operators.numbering import number_rows

_HOUR_MICROS = 3_600_000_000


def market_cap_consistency(history: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Unique (id, timestamp) rows whose market cap differs from price × supply by more than `tolerance`.

    Only rows where cap, price and supply are all non-zero are compared, since a zero may
    be a default fill rather than a figure.
    """
    unique = one_per_key(history.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()),
                         ["id", "timestamp"], ["_id", "id", "timestamp", "symbol", "priceUsd", "supply", "marketCapUsd"])
    price, supply, cap = (F.col(c).cast("double") for c in ("priceUsd", "supply", "marketCapUsd"))
    implied = price * supply
    gap = (cap - implied) / implied
    return unique.where((price != 0) & (supply != 0) & (cap != 0)).select(
        "id", "timestamp", "symbol",
        price.alias("price_usd"), supply.alias("supply"), cap.alias("market_cap_usd"),
        implied.alias("implied_market_cap"), gap.alias("relative_gap"),
    ).where(F.abs(F.col("relative_gap")) > tolerance)


def price_as_of(history: DataFrame, lag_hours: int = 24, max_staleness_hours: int = 1) -> DataFrame:
    """Each unique (id, timestamp) with the asset's price as of `lag_hours` earlier.

    An as-of join written as windows: the asset's rows are also emitted shifted forward
    by `lag_hours` as reference rows, merged in time order with the originals, and the
    last reference seen is carried forward.  A reference more than `max_staleness_hours`
    before the target instant is not used.  Time is cut into day buckets (at least the
    staleness limit) and references within the limit of a bucket's end are also copied
    into the next bucket, so windows run per (asset, bucket) and an asset with a huge
    history spreads over many tasks.
    """
    unique = one_per_key(history.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()),
                         ["id", "timestamp"], ["_id", "id", "timestamp", "priceUsd", "changePercent24Hr"])
    t = F.unix_micros("timestamp")
    lag = lag_hours * _HOUR_MICROS
    stale = max_staleness_hours * _HOUR_MICROS
    width = max(max_staleness_hours, 24) * _HOUR_MICROS
    targets = unique.select("id", t.alias("_t"), F.lit(1).alias("_kind"), "timestamp", "priceUsd",
                            "changePercent24Hr", F.lit(None).cast("long").alias("_ref_t"),
                            F.lit(None).cast("decimal(38,5)").alias("_ref_price"))
    references = unique.select("id", (t + F.lit(lag)).alias("_t"), F.lit(0).alias("_kind"),
                               F.lit(None).cast("timestamp").alias("timestamp"),
                               F.lit(None).cast("decimal(38,5)").alias("priceUsd"),
                               F.lit(None).cast("decimal(38,5)").alias("changePercent24Hr"),
                               t.alias("_ref_t"), F.col("priceUsd").alias("_ref_price"))
    bucket = F.floor(F.col("_t") / F.lit(width)).cast("long")
    targets = targets.withColumn("_bucket", bucket)
    references = references.withColumn("_bucket", bucket)
    near_end = F.col("_t") >= (F.col("_bucket") + 1) * F.lit(width) - F.lit(stale)
    references = references.unionByName(references.where(near_end).withColumn("_bucket", F.col("_bucket") + 1))
    # References sort before targets at the same instant, so a reference exactly
    # lag_hours earlier is used.
    upto = Window.partitionBy("id", "_bucket").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    ref = F.last(F.when(F.col("_kind") == 0, F.struct("_ref_t", "_ref_price")), ignorenulls=True).over(upto)
    merged = targets.unionByName(references).withColumn("_ref", ref).where(F.col("_kind") == 1)
    fresh = F.col("_ref._ref_t") >= F.col("_t") - F.lit(lag + max_staleness_hours * _HOUR_MICROS)
    return merged.select(
        "id", "timestamp", "priceUsd", "changePercent24Hr",
        F.when(fresh, F.timestamp_micros(F.col("_ref._ref_t"))).alias("reference_time"),
        F.when(fresh, F.col("_ref._ref_price")).alias("reference_price"),
    )


def reported_change_check(history: DataFrame, tolerance_points: float = 1.0) -> DataFrame:
    """Snapshots whose reported 24-hour change differs from the change implied by stored prices.

    The implied change compares the price with the price as of 24 hours earlier (within
    an hour of staleness); rows without such a reference, or with a zero reference
    price, are not judged.  `difference` is in percentage points.
    """
    priced = price_as_of(history).where(
        F.col("reference_price").isNotNull() & (F.col("reference_price") != 0)
    )
    implied = (F.col("priceUsd").cast("double") / F.col("reference_price").cast("double") - 1.0) * 100.0
    reported = F.col("changePercent24Hr").cast("double")
    return priced.select(
        "id", "timestamp", "reference_time",
        F.col("priceUsd").cast("double").alias("price_usd"),
        F.col("reference_price").cast("double").alias("reference_price"),
        reported.alias("reported_change"), implied.alias("implied_change"),
        (reported - implied).alias("difference"),
    ).where(F.abs(F.col("difference")) > tolerance_points)


def rank_consistency_check(history: DataFrame) -> DataFrame:
    """Snapshot rows whose stored rank differs from their place by stored market cap.

    Within each instant, unique (id, timestamp) rows are numbered by market cap
    (descending, then id) with distributed numbering, so a huge snapshot is ranked by
    many tasks.  Rows with a null rank are reported too.
    """
    unique = one_per_key(
        history.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()),
        ["id", "timestamp"], ["_id", "id", "timestamp", "rank", "symbol", "marketCapUsd"],
    )
    placed = number_rows(unique, [F.col("marketCapUsd").desc(), F.col("id").asc()], "cap_rank", groups=["timestamp"])
    return placed.where(F.col("rank").isNull() | (F.col("rank") != F.col("cap_rank"))).select(
        "timestamp", "id", "symbol", "rank", "cap_rank", F.col("marketCapUsd").cast("double").alias("market_cap_usd")
    )
