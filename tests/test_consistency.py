"""As-of price lookup and figure checks against brute force in pandas."""

import pandas as pd
from pyspark.sql import functions as F

from tickertape.operators import consistency
from tickertape.sources import tables


def test_price_as_of_matches_merge_asof(spark, data_root):
    history = tables.history(spark, f"{data_root}/odd")
    ours = consistency.price_as_of(history).select(
        "id", "timestamp", F.col("reference_time"), F.col("reference_price").cast("double").alias("ref")
    ).toPandas()
    raw = history.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "_id", "id", "timestamp", F.col("priceUsd").cast("double").alias("price")
    ).toPandas()
    unique = raw.sort_values("_id").groupby(["id", "timestamp"], as_index=False).last()
    left = unique.assign(key=unique["timestamp"] - pd.Timedelta(hours=24)).sort_values("key")
    right = unique.rename(columns={"timestamp": "reference_time", "price": "ref"})[["id", "reference_time", "ref"]]
    right = right.assign(key=right["reference_time"]).sort_values("key")
    brute = pd.merge_asof(left, right, on="key", by="id", direction="backward", tolerance=pd.Timedelta(hours=1))
    got = {(r.id, r.timestamp): (r.reference_time, r.ref) for r in ours.itertuples()}
    want = {(r.id, r.timestamp): (r.reference_time, r.ref) for r in brute.itertuples()}
    assert got.keys() == want.keys()
    mismatches = [k for k in want if not (pd.isna(want[k][1]) and pd.isna(got[k][1])) and got[k] != want[k]]
    assert not mismatches, mismatches[:5]
    assert sum(not pd.isna(v[1]) for v in want.values()) > 100


def test_market_cap_consistency_flags_only_disagreeing_rows(spark):
    rows = [("a1", "a", "2026-02-01 00:00:00", "A", 2.0, 10.0, 20.0), ("a2", "b", "2026-02-01 00:00:00", "B", 2.0, 10.0, 25.0),
            ("a3", "c", "2026-02-01 00:00:00", "C", 0.0, 10.0, 25.0)]
    df = spark.createDataFrame(rows, "_id string, id string, ts string, symbol string, p double, s double, c double")
    history = df.select(
        "_id", "id", F.col("ts").cast("timestamp").alias("timestamp"), "symbol",
        F.col("p").cast("decimal(38,5)").alias("priceUsd"), F.col("s").cast("decimal(38,5)").alias("supply"),
        F.col("c").cast("decimal(38,5)").alias("marketCapUsd"),
    )
    flagged = consistency.market_cap_consistency(history).collect()
    assert [(r.id, r.relative_gap) for r in flagged] == [("b", 0.25)]
