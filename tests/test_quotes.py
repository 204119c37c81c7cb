"""Volume spikes and frozen feeds over the edges of time buckets, on made-up quotes."""

import random
from statistics import median

from pyspark.sql import functions as F

from tickertape.operators import quotes

HOUR = 3600
WEEK = 168 * HOUR


def _history(spark, rows):
    made = spark.createDataFrame([(f"{i:024x}", "a", at, volume) for i, (at, volume) in enumerate(rows)], "_id string, id string, at long, v int")
    return made.select("_id", "id", F.timestamp_seconds("at").alias("timestamp"), F.lit("A").alias("symbol"),
                       F.col("v").cast("decimal(38,5)").alias("volumeUsd24Hr"), F.lit(1).cast("decimal(38,5)").alias("priceUsd"))


def test_medians_reach_over_bucket_edges(spark):
    rng = random.Random(9)
    # 120 days cross two edges of buckets of 49 days.
    volumes = {at: rng.choice([0, 1, 2, 3, 5, 9]) for at in rng.sample(range(0, 120 * 24 * HOUR, HOUR), 900)}
    volumes[49 * 24 * HOUR] = 40
    wanted = {}
    for at, volume in volumes.items():
        before = [v for t, v in volumes.items() if at - WEEK <= t < at and v]
        if volume and before and volume > 2 * median(before):
            wanted[at] = float(median(before))
    got = quotes.volume_spikes(_history(spark, volumes.items())).collect()
    assert {int(r.timestamp.timestamp()): r.median_volume for r in got} == wanted and 49 * 24 * HOUR in wanted


def test_a_run_over_several_weeks_is_one(spark):
    volumes = [(day * 24 * HOUR, 7 if 3 <= day < 31 else day % 2) for day in range(40)]
    none = spark.createDataFrame([], "quote_id long, venue string, id string, priceUsd decimal(38,5), volumeUsd24Hr decimal(38,5), timestamp timestamp")
    got = quotes.stale_quotes(_history(spark, volumes), none).collect()
    assert [(int(r.first_timestamp.timestamp()) // (24 * HOUR), int(r.last_timestamp.timestamp()) // (24 * HOUR), r.snapshots) for r in got] == [(3, 30, 28)]
