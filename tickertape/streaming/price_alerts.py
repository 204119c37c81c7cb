"""Alerts on sharp price moves between neighbouring snapshots of an asset, kept right while messages stream in.

Each asset's quotes lie in the state store, one entry for each day.  A new quote is compared
with its neighbours in time, not in arrival: a late one gives or withdraws the alert of the
quote after it too.  A micro-batch emits only alerts that are new, changed or withdrawn, and a
task holds the days that its rows touch.
"""

from __future__ import annotations

import json
import sys
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tickertape.operators.refine import refine
from tickertape.streaming.jobs import newest_versions, start_view

# The state processor travels with the tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = 86_400
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"

ALERT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("timestamp", T.TimestampType()), T.StructField("symbol", T.StringType()),
    T.StructField("price_usd", T.DoubleType()), T.StructField("previous_timestamp", T.TimestampType()),
    T.StructField("previous_price_usd", T.DoubleType()), T.StructField("change", T.DoubleType()),
])
_EMITTED = T.StructType([
    T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in ALERT_SCHEMA])


class AlertBook:
    """One asset's quotes by day, read and written through `load` and `save`.

    A quote is [partition, offset, element, price, symbol, time of the quote it was alerted against].
    """

    def __init__(self, days: list[int], load, save, threshold: Decimal):
        self.days, self.load, self.save, self.threshold = days, load, save, threshold
        self.open: dict[int, dict[int, list]] = {}

    def _quotes(self, day: int) -> dict[int, list]:
        if day not in self.open:
            place = bisect_left(self.days, day)
            there = place < len(self.days) and self.days[place] == day
            self.open[day] = {int(at): quote for at, quote in json.loads(self.load(day)).items()} if there else {}
        return self.open[day]

    def _priced(self, day: int) -> list[int]:
        """The times of a day's quotes that have a price."""
        return sorted(at for at, quote in self._quotes(day).items() if Decimal(quote[3]) > 0)

    def _before(self, at: int) -> int | None:
        times = self._priced(at // DAY)
        place = bisect_left(times, at)
        if place:
            return times[place - 1]
        return next((times[-1] for day in reversed(self.days[:bisect_left(self.days, at // DAY)]) if (times := self._priced(day))), None)

    def _after(self, at: int) -> int | None:
        times = self._priced(at // DAY)
        place = bisect_right(times, at)
        if place < len(times):
            return times[place]
        return next((times[0] for day in self.days[bisect_right(self.days, at // DAY):] if (times := self._priced(day))), None)

    def take(self, rows: list[tuple]) -> list[tuple]:
        """Adds (time, partition, offset, element, price, symbol) rows; alerts as _EMITTED without id, withdrawn ones without prices."""
        touched = set()
        for at, *order, price, symbol in rows:
            quotes = self._quotes(at // DAY)
            if at not in quotes or quotes[at][:3] < order:
                quotes[at] = [*order, price, symbol, quotes[at][5] if at in quotes else None]
                touched.add(at)
        for day in {at // DAY for at in touched}.difference(self.days):
            insort(self.days, day)
        out = []
        changed = {at // DAY for at in touched}
        for at in touched | {later for later in map(self._after, touched) if later is not None}:
            quote = self._quotes(at // DAY)[at]
            price, before = Decimal(quote[3]), self._before(at)
            old = Decimal(self._quotes(before // DAY)[before][3]) if before is not None else None
            if price > 0 and old is not None and abs(price - old) > self.threshold * old:
                out.append((at, quote[4], float(price), before, float(old), float(price) / float(old) - 1))
                quote[5] = before
                changed.add(at // DAY)
            elif quote[5] is not None:
                out.append((at, None, None, None, None, None))
                quote[5] = None
                changed.add(at // DAY)
        for day in changed:
            self.save(day, json.dumps(self.open[day]))
        self.open.clear()
        return out


class _AlertProcessor(StatefulProcessor):
    def __init__(self, threshold: Decimal):
        self.threshold = threshold

    def init(self, handle) -> None:
        self.days = handle.getValueState("days", "days string")
        self.quotes = handle.getMapState("quotes", "day int", "quotes string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self.days.get()
        days = json.loads(known[0]) if known else []
        book = AlertBook(days, lambda day: self.quotes.getValue((day,))[0],
                         lambda day, text: self.quotes.updateValue((day,), (text,)), self.threshold)
        for frame in rows:
            there = len(days)
            made = book.take(list(frame[["at", "partition", "offset", "element", "price", "symbol"]].itertuples(index=False, name=None)))
            if len(days) > there:
                self.days.update((json.dumps(days),))
            if made:
                out = pd.DataFrame([(key[0], *alert) for alert in made], columns=_EMITTED.names)
                yield out.astype({"timestamp": "Int64", "previous_timestamp": "Int64", "price_usd": "float64",
                                  "previous_price_usd": "float64", "change": "float64"})

    def close(self) -> None:
        pass


def price_alerts(stream: DataFrame, table_path: str, checkpoint: str, actor: str, at, threshold: float = 0.1,
                 available_now: bool = True) -> StreamingQuery:
    """Keeps a table of all price moves of more than `threshold` from one snapshot of an asset to the next.

    Of several rows for one asset and time, that of the highest partition, offset and element
    counts.  Prices of 0, which stand for missing ones, are passed over.  Messages that are not
    UTF-8 give no rows.
    """
    spark = stream.sparkSession
    readable = stream.where(F.is_valid_utf8(F.col("value").cast("string")))
    refined = refine(readable, actor, at, keep=["partition", "offset"], position="element")
    quotes = refined.where("id is not null and timestamp is not null").select(
        "id", F.unix_seconds("timestamp").alias("at"), "partition", "offset", "element", F.col("priceUsd").cast("string").alias("price"), "symbol")
    moves = quotes.groupBy("id").transformWithStateInPandas(_AlertProcessor(Decimal(str(threshold))), _EMITTED, "Update", "None")
    alerts = moves.withColumns({name: F.timestamp_seconds(name) for name in ("timestamp", "previous_timestamp")})
    # Only this state store has maps; a running query keeps the one it was started with.
    previous = spark.conf.get(_PROVIDER_CONF)
    spark.conf.set(_PROVIDER_CONF, _ROCKSDB)
    try:
        return start_view(alerts, table_path, checkpoint, ["id", "timestamp"], available_now)
    finally:
        spark.conf.set(_PROVIDER_CONF, previous)


def read_price_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """The alerts that stand."""
    return newest_versions(spark, table_path, ALERT_SCHEMA, ["id", "timestamp"]).where("previous_timestamp is not null")
