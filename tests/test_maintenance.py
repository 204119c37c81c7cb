"""History maintenance laws, brute-force checks of approximate and numbered results."""

import glob
import json
import math
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickertape.operators import history as hist
from tickertape.operators.numbering import number_rows
from tickertape.plans import catalog
from tickertape.sources import tables
from tickertape.testing import compare_rows

ACTOR, AT = "tester@host", "2024-02-01 00:00:00"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_dedup_is_idempotent(spark, small_dir):
    once = hist.dedup_history(tables.history(spark, small_dir))
    assert not compare_rows(_rows(once), _rows(hist.dedup_history(once)))


def test_number_rows_matches_a_global_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    order = [F.col("k").desc(), F.col("id")]
    ours = number_rows(df, order).select("id", "position")
    brute = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("position"))
    assert not compare_rows(_rows(ours), _rows(brute))


def test_approximate_answers_stay_within_their_bounds(spark, small_dir):
    history = tables.history(spark, small_dir)
    exact = {r.date: r.n for r in history.where(F.col("timestamp").isNotNull()).groupBy(
        F.to_date("timestamp").alias("date")).agg(F.countDistinct("id").alias("n")).collect()}
    for r in hist.approx_distinct_assets_daily(history).collect():
        assert abs(r.assets_estimate - exact[r.date]) <= max(1, 0.05 * exact[r.date])
    prices = {}
    for r in history.where(F.col("symbol").isNotNull()).select("symbol", F.col("priceUsd").cast("double")).collect():
        prices.setdefault(r.symbol, []).append(r.priceUsd)
    for r in hist.approx_price_quantiles(history).collect():
        values = sorted(prices[r.symbol])
        n = len(values)
        assert r.rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i for i, v in enumerate(values) if v == got]
            assert positions and min(abs(i + 1 - q * n) for i in positions) <= max(1.0, 0.01 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_late_messages_against_python(spark, data_root, scale):
    small_dir = f"{data_root}/{scale}"
    rows = pq.read_table(f"{small_dir}/feed_messages.parquet").to_pylist()
    expected = set()
    for r in rows:
        try:
            doc = json.loads(r["value"].decode("utf-8"))
        except (AttributeError, ValueError):
            continue
        ts = doc.get("timestamp") if isinstance(doc, dict) else None
        if isinstance(ts, int) and not isinstance(ts, bool):
            snap = math.trunc(ts / 1000)
            lag = math.trunc(r["timestamp"].timestamp() - snap)
            if lag > 3600:
                expected.add((r["partition"], r["offset"], lag))
    got = {(r.partition, r.offset, r.lag_seconds) for r in catalog.late_messages(spark, small_dir).collect()}
    assert got == expected
    if scale == "sf0.1":
        assert expected


def test_grouped_numbering_splits_a_hot_group_exactly(spark):
    df = spark.range(0, 20000, numPartitions=9).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 13).cast("string")).alias("g"),
        (F.col("id") * 7919 % 20011).alias("k"), F.col("id"),
    )
    order = [F.col("k").desc(), F.col("id")]
    ours = number_rows(df, order, groups=["g"]).select("id", "position")
    brute = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("position"))
    assert not compare_rows(_rows(ours), _rows(brute))
