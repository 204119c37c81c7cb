"""The state job over several runs, with stops at any point.  Messages are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickertape.plans import market_state
from tickertape.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, RESPONSE_LINE_SCHEMA, TOPIC_SCHEMA
from tickertape.session import new_location
from tickertape.sources import history_store as store

UTC = dt.timezone.utc


def _document(day, **prices):
    assets = ",".join(f'{{"id":"{i}","priceUsd":"{p}"}}' for i, p in prices.items())
    return f'{{"data":[{assets}],"timestamp":{int(dt.datetime(2026, 2, day, tzinfo=UTC).timestamp() * 1000)}}}'


def _topic(spark, rows):
    made = [(None, value if isinstance(value, bytes) else value.encode(), "t", 0, offset, dt.datetime(2026, 2, 20, tzinfo=UTC), 0) for offset, value in rows]
    return spark.createDataFrame(made, TOPIC_SCHEMA)


def _lines(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_LINE_SCHEMA)


def _stored(spark):
    rows = [("aa", "a", 1, 5), ("ab", "a", 1, 6), ("ac", "b", 2, 7), ("ad", None, 2, 8)]
    known = spark.createDataFrame(rows, "_id string, id string, day int, price int").select(
        "_id", "id", F.make_timestamp(F.lit(2026), F.lit(2), "day", F.lit(0), F.lit(0), F.lit(0)).alias("timestamp"),
        F.col("price").cast("decimal(38,5)").alias("priceUsd"))
    return spark.createDataFrame([], HISTORY_SCHEMA).unionByName(known, allowMissingColumns=True).select(HISTORY_COLUMNS)


def _state(spark, root):
    return {r.id: (r.price_usd, r.first_timestamp.day, r.last_timestamp.day, r.snapshots) for r in market_state.read_state(spark, root).collect()}


FIRST = [(0, _document(1, a=9)), (1, _document(3, a=1, b=2)), (2, "oops"), (3, b'{"data":[{"id":"a\xff"}],"timestamp":0}')]
LANDED = [("f1", 1, _document(3, b=4)), ("f1", 2, '{"data":['), ("f1", 3, ""), ("f2", 1, '{"error":"busy"}')]


def _files(root):
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(root.removeprefix("file:")) for name in names}


def test_new_input_joins_and_a_second_run_changes_nothing(spark):
    root = new_location(spark, "state-test")
    refresh = lambda topic, lines: market_state.refresh(_stored(spark), _topic(spark, topic), _lines(spark, lines), root, "x", "2026-02-20")
    refresh(FIRST, LANDED)
    assert _state(spark, root) == {"a": (1.0, 1, 3, 2), "b": (4.0, 2, 3, 2)}
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert sorted(r.outcome for r in quarantine.collect()) == ["error_body", "not_json", "not_json", "not_json"]
    assert sorted((r.fileName, r.lineNumber) for r in spark.read.parquet(f"{root}/topic").collect()) == [("f1", 1), ("f2", 1)]

    before = _files(root)
    refresh(FIRST, LANDED)
    assert _files(root) == before

    # A late message for a stored day, one for a new day, and another file.
    refresh([*FIRST, (4, _document(2, b=3, c=5)), (5, _document(4, a=2))], [*LANDED, ("f3", 1, _document(4, a=3))])
    assert _state(spark, root) == {"a": (3.0, 1, 4, 3), "b": (4.0, 2, 3, 2), "c": (5.0, 2, 2, 1)}
    assert market_state.read_history(spark, root).count() == 8


@pytest.mark.parametrize("stop", range(5))
def test_a_run_stopped_at_any_write_is_made_good_by_the_next(spark, monkeypatch, stop):
    root = new_location(spark, "state-stop-test")
    refresh = lambda topic, lines: market_state.refresh(_stored(spark), _topic(spark, topic), _lines(spark, lines), root, "x", "2026-02-20")
    refresh(FIRST[:1], LANDED[:0])
    before, writes, write = _state(spark, root), [], store.write_batch

    def stopping(*args, **kwargs):
        if len(writes) == stop:
            raise RuntimeError("stopped")
        writes.append(write(*args, **kwargs))

    monkeypatch.setattr(store, "write_batch", stopping)
    with pytest.raises(RuntimeError):
        refresh(FIRST, LANDED)
    monkeypatch.setattr(store, "write_batch", write)
    assert _state(spark, root) == before == {"a": (9.0, 1, 1, 1), "b": (7.0, 2, 2, 1)}
    refresh(FIRST, LANDED)
    assert _state(spark, root) == {"a": (1.0, 1, 3, 2), "b": (4.0, 2, 3, 2)}
    assert market_state.read_history(spark, root).count() == 4


def test_without_any_input(spark):
    root = new_location(spark, "state-empty-test")
    market_state.refresh(_stored(spark).limit(0), _topic(spark, []), _lines(spark, []), root, "x", "2026-02-20")
    assert _state(spark, root) == {}
