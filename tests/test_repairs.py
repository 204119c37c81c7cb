"""Jobs that write, resume and merge: what they leave behind."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tickertape.operators import series
from tickertape.operators.history import in_days
from tickertape.plans import catalog
from tickertape.session import new_location
from tickertape.sources import history_store as store


def _messages(spark, rows):
    """(offset, snapshot day, asset id, price) as topic rows of one partition; made up for the test."""
    made = [(0, o, f'{{"data":[{{"id":"{i}","priceUsd":"{p}"}}],"timestamp":{int(dt.datetime(2026, 2, d, tzinfo=dt.timezone.utc).timestamp() * 1000)}}}')
            for o, d, i, p in rows]
    frame = spark.createDataFrame(made, "partition int, offset long, value string")
    return frame.withColumns({"timestamp": F.timestamp_seconds(F.col("offset")), "topic": F.lit("t")})


def test_leading_symbols_skip_case_variants_without_losing_places(spark):
    rows = [("Abc", 1), *[(v, 2) for v in ("ABC", "aBC", "abC", "abc", "AbC", "aBc", "ABc")], ("XYZ", 3)]
    history = spark.createDataFrame(rows, "symbol string, rank int")
    assert catalog.leading_symbols(history, 2) == ["Abc", "XYZ"]


def test_forward_fill_takes_symbols_that_differ_by_case(spark):
    rows = [("Abc", 1, 1), ("ABC", 2, 2)]
    history = spark.createDataFrame(rows, "symbol string, at int, price int").select(
        "symbol", F.timestamp_seconds("at").alias("timestamp"), F.col("price").cast("decimal(38,5)").alias("priceUsd"))
    got = series.forward_filled_price_series(history, ["Abc", "ABC"]).collect()
    assert {(r.symbol, r.price_usd, r.filled) for r in got} == {("Abc", 1.0, False), ("Abc", 1.0, True), ("ABC", 2.0, False)}


def test_dashboard_view_and_rejected_requests_are_written(spark, tiny_dir, monkeypatch):
    made = []
    monkeypatch.setattr(catalog, "new_location", lambda s, name: made.append(new_location(s, name)) or made[-1])
    summary = catalog.dashboard_view(spark, tiny_dir).collect()
    rejected = catalog.summary_requests_validation(spark, tiny_dir)
    parts = {name: spark.read.parquet(f"{made[0]}/{name}") for name in ("price_series", "market_cap_series", "leaderboard")}
    assert len(summary) == 1 and summary[0].quantity == 2.5
    assert parts["price_series"].count() == parts["market_cap_series"].count() > 0 and parts["leaderboard"].count() > 0
    assert spark.read.parquet(made[1]).count() == rejected.count()


def test_date_ranges_prune_partitions(spark, tiny_dir):
    table = new_location(spark, "prune-test")
    store.write_by_date(catalog._history(spark, tiny_dir), table)
    plan = in_days(store.read_by_date(spark, table), "2026-02-10", "2026-02-11")._jdf.queryExecution().executedPlan().toString()
    assert "snapshotDate" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_wide_market_caps_hold_the_cells_of_the_series(spark, tiny_dir):
    wide = catalog.market_cap_series_wide(spark, tiny_dir)
    assert wide.columns == ["timestamp", "AAA", "LSP", "XLE", "USDQ"]
    cells = series.market_cap_series(catalog._history(spark, tiny_dir), symbols=wide.columns[1:]).count()
    assert sum(v is not None for row in wide.collect() for v in row[1:]) == cells
