"""Per-asset windows cut into time buckets give exactly the unbucketed answers."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tickertape.operators import history as hist

DAY = 86_400


def _history(spark, stamps):
    """A hot asset 'h' quoted at the given epoch seconds plus a quiet asset 'q' (made up for the test)."""
    rows = [(f"{i:024x}", "h", s, float(i % 7) + 0.5) for i, s in enumerate(stamps)]
    rows += [(f"{len(rows) + i:024x}", "q", s, 2.0) for i, s in enumerate([0, DAY * 3])]
    df = spark.createDataFrame(rows, "_id string, id string, s long, p double")
    return df.select("_id", "id", F.timestamp_seconds("s").alias("timestamp"),
                     F.col("p").cast("decimal(38,5)").alias("priceUsd"))


def _stamps():
    """Random instants over 15 days plus instants just around day and week boundaries."""
    rng = random.Random(7)
    edges = [DAY * d + o for d in range(1, 15) for o in (-DAY + 1, -1, 0, 1, -900, 901)]
    return sorted(set(e for e in edges if e >= 0) | {rng.randrange(0, DAY * 15) for _ in range(600)})


def test_gaps_match_a_sequential_scan(spark):
    stamps = _stamps()
    got = {(r.id, int(r.gap_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.gap_seconds)
           for r in hist.snapshot_gaps(_history(spark, stamps), 900).collect()}
    want = {("h", a, b - a) for a, b in zip(stamps, stamps[1:]) if b - a > 900} | {("q", 0, DAY * 3)}
    assert got == want


def test_moving_average_matches_a_direct_sum(spark):
    stamps = _stamps()
    prices = {s: float(i % 7) + 0.5 for i, s in enumerate(stamps)}
    rows = hist.moving_average_price(_history(spark, stamps)).where("id = 'h'").collect()
    assert len(rows) == len(stamps)
    for r in rows:
        t = int(r.timestamp.replace(tzinfo=dt.timezone.utc).timestamp())
        inside = [prices[s] for s in stamps if t - DAY < s <= t]
        assert r.window_rows == len(inside)
        assert abs(r.avg_24h - sum(inside) / len(inside)) < 1e-9
