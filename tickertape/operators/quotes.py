"""Quotes over time: unusual volumes, feeds that stand still, and one price from many venues.

All look at an asset's rows in time order.  Time is cut into buckets, so that an asset with a
long history is spread over many tasks, and what reaches over a bucket's edge is put together.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.operators.history import one_per_key

# The sliding median's code travels with the tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAY = 86_400_000_000
_WEEK = 7 * _DAY


def trailing_medians(times: np.ndarray, values: np.ndarray, span: int) -> np.ndarray:
    """For each of the ascending `times`, the median of the values in the `span` before it (NaN if there is none)."""
    medians, inside, start = np.full(len(times), np.nan), [], 0
    for place, (time, value) in enumerate(zip(times.tolist(), values.tolist(), strict=True)):
        while times[start] < time - span:
            del inside[bisect_left(inside, values[start])]
            start += 1
        if inside:
            half = len(inside) // 2
            medians[place] = inside[half] if len(inside) % 2 else (inside[half - 1] + inside[half]) / 2
        insort(inside, value)
    return medians


def volume_spikes(history: DataFrame, multiple: float = 2.0, days: int = 7) -> DataFrame:
    """Snapshots whose 24-hour volume is over `multiple` times the asset's median of the `days` before.

    Volumes of 0, which stand for missing ones, are left out.  A bucket is seven spans long and
    also gets the last span before it.
    """
    unique = one_per_key(history.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()), ["id", "timestamp"],
                         ["_id", "id", "timestamp", "symbol", "volumeUsd24Hr"]).where("volumeUsd24Hr > 0")
    span = days * _DAY
    width = 7 * span
    at = F.unix_micros("timestamp")
    bucket = F.floor(at / width)
    rows = unique.select("id", "symbol", at.alias("at"), F.col("volumeUsd24Hr").cast("double").alias("volume"), bucket.alias("own"),
                         F.explode(F.array_distinct(F.array(bucket, F.floor((at + span) / width)))).alias("bucket"))

    def spikes(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("at")
        group["median"] = trailing_medians(group["at"].to_numpy(), group["volume"].to_numpy(), span)
        return group[(group["own"] == group["bucket"]) & (group["volume"] > multiple * group["median"])][
            ["id", "at", "symbol", "volume", "median"]]

    found = rows.groupBy("id", "bucket").applyInPandas(spikes, "id string, at long, symbol string, volume double, median double")
    return found.select("id", F.timestamp_micros("at").alias("timestamp"), "symbol", F.col("volume").alias("volume_usd_24hr"),
                        F.col("median").alias("median_volume"), (F.col("volume") / F.col("median")).alias("ratio"))


def stale_quotes(history: DataFrame, quotes: DataFrame, min_snapshots: int = 3) -> DataFrame:
    """Runs of `min_snapshots` or more neighbouring quotes of one feed with the same price and volume.

    Each venue of `quotes` is a feed, and so is `history` (venue null).  Runs are found within
    weeks.  Only the first and last run of a week can go on in the next one, so these alone are
    joined across weeks.
    """
    stored = history.select(F.lit(None).cast("string").alias("venue"), "id", "timestamp", F.lower("_id").alias("written"),
                            "priceUsd", "volumeUsd24Hr")
    polled = quotes.select("venue", "id", "timestamp", F.lpad(F.col("quote_id").cast("string"), 20, "0").alias("written"),
                           "priceUsd", "volumeUsd24Hr")
    values = ["priceUsd", "volumeUsd24Hr"]
    rows = stored.union(polled).where("id is not null and timestamp is not null").groupBy("venue", "id", "timestamp").agg(
        F.max_by(F.struct(*values), "written").alias("v")).select("venue", "id", "timestamp", F.struct("v.*").alias("v"))
    rows = rows.where("v.priceUsd is not null and v.volumeUsd24Hr is not null").withColumn("week", F.floor(F.unix_micros("timestamp") / _WEEK))

    feed = ["venue", "id"]
    inside = Window.partitionBy(*feed, "week").orderBy("timestamp")
    starts = rows.withColumn("new", (~F.col("v").eqNullSafe(F.lag("v").over(inside))).cast("long"))
    runs = starts.withColumn("run", F.sum("new").over(inside)).groupBy(*feed, "week", "run").agg(
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"), F.count(F.lit(1)).alias("snapshots"),
        F.first("v").alias("v"))
    runs = runs.withColumn("runs", F.max("run").over(Window.partitionBy(*feed, "week")))
    edge = (F.col("run") == 1) | (F.col("run") == F.col("runs"))

    across = Window.partitionBy(*feed).orderBy("first_timestamp")
    # Two runs of one week are never neighbours with equal values.
    goes_on = F.col("v").eqNullSafe(F.lag("v").over(across)) & (F.col("week") != F.lag("week").over(across))
    joined = runs.where(edge).withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("long"))
    joined = joined.withColumn("run", F.sum("new").over(across)).groupBy(*feed, "run").agg(
        F.min("first_timestamp").alias("first_timestamp"), F.max("last_timestamp").alias("last_timestamp"),
        F.sum("snapshots").alias("snapshots"), F.first("v").alias("v"))
    columns = [*feed, "first_timestamp", "last_timestamp", "snapshots", "v"]
    return joined.select(columns).union(runs.where(~edge).select(columns)).where(F.col("snapshots") >= min_snapshots).select(
        *columns[:-1], F.col("v.priceUsd").alias("price_usd"), F.col("v.volumeUsd24Hr").alias("volume_usd_24hr"))


def consolidated_venue_prices(history: DataFrame, quotes: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """One price per asset and poll: the mean of all venues' newest quotes, weighted by volume, beside the listed price.

    A quote counts for `max_age_hours`, so a venue that missed a poll keeps its last one.  The
    listed price is one more feed.  Every feed is asked at every poll of an asset, within buckets
    seven spans long that also get the last span before them.
    """
    span = max_age_hours * 3_600_000_000
    width = 7 * span
    value = F.struct(F.col("priceUsd").cast("double").alias("price"), F.col("volumeUsd24Hr").cast("double").alias("volume"))
    polled = quotes.where("id is not null and timestamp is not null").groupBy("id", "timestamp", "venue").agg(
        F.max_by(F.struct("priceUsd", "volumeUsd24Hr"), "quote_id").alias("q")).select("id", "timestamp", "venue", "q.*")
    polled = polled.where("priceUsd > 0 and volumeUsd24Hr > 0").select("id", "timestamp", F.lit(False).alias("listed"), "venue", value.alias("quote"))
    listed = history.where("id is not null and timestamp is not null and priceUsd > 0").groupBy("id", "timestamp").agg(
        F.max_by("priceUsd", "_id").alias("priceUsd"), F.lit(None).alias("volumeUsd24Hr")).select(
        "id", "timestamp", F.lit(True).alias("listed"), F.lit(None).cast("string").alias("venue"), value.alias("quote"))

    at = F.unix_micros("timestamp")
    own = F.floor(at / width)
    known = polled.union(listed).select("id", "listed", "venue", at.alias("at"), "quote", own.alias("own"), F.explode(
        F.array_distinct(F.array(own, F.floor((at + span) / width)))).alias("bucket"))
    polls = polled.select("id", own.alias("bucket"), at.alias("at")).distinct()
    asked = polls.join(known.select("id", "bucket", "listed", "venue").distinct(), ["id", "bucket"])
    rows = known.select("id", "bucket", "listed", "venue", "at", F.struct("at", "quote").alias("known"), F.lit(False).alias("asked")).unionByName(
        asked.withColumns({"known": F.lit(None), "asked": F.lit(True)}))
    upto = Window.partitionBy("id", "bucket", "listed", "venue").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    newest = rows.withColumn("known", F.last("known", ignorenulls=True).over(upto)).where(F.col("asked") & (F.col("at") - F.col("known.at") <= span))

    price, volume = F.col("known.quote.price"), F.col("known.quote.volume")
    venue = lambda column: F.when(~F.col("listed"), column)
    return newest.groupBy("id", "at").agg(
        F.count_if(~F.col("listed")).alias("venues"), (F.sum(venue(price * volume)) / F.sum(venue(volume))).alias("price_usd"),
        F.min(venue(price)).alias("low_usd"), F.max(venue(price)).alias("high_usd"), F.max(F.when(F.col("listed"), price)).alias("listed_price_usd"),
    ).select("id", F.timestamp_micros("at").alias("timestamp"), "venues", "price_usd", "low_usd", "high_usd", "listed_price_usd",
             (F.col("price_usd") / F.col("listed_price_usd")).alias("ratio"))
