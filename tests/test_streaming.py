"""Streaming jobs: restarts add nothing, retries replace, late data is kept, views equal batch."""

import datetime as dt
import glob
import json
import tempfile
from tickertape.operators.refine import refine
from tickertape.schema import REFINED_COLUMNS, TOPIC_SCHEMA
from tickertape.sources import history_store as store
from tickertape.sources import topic

ACTOR, AT = "tester@host", "2024-02-01 00:00:00"


def _doc(ts_ms, *assets):
    return json.dumps({"data": [dict(zip(["id", "symbol", "priceUsd"], a)) for a in assets], "timestamp": ts_ms})


def _land(spark, folder, rows):
    """Writes topic rows (partition, offset, value) as one new Parquet file of the folder."""
    broker = dt.datetime(2026, 3, 1, 12, 0, 0)
    data = [(None, v.encode() if isinstance(v, str) else v, "t", p, o, broker, 0) for p, o, v in rows]
    spark.createDataFrame(data, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _refined_rows(spark, path):
    return store.read_batches(spark, path).select(*REFINED_COLUMNS)


def test_retried_batch_replaces_its_rows(spark):
    where = tempfile.mkdtemp(prefix="retry-")
    rows = refine(spark.createDataFrame([(_doc(1704067200000, ("a", "A", "1")),)], "value string"), ACTOR, AT)
    for _ in range(3):
        store.write_batch(rows, where, 7)
    store.write_batch(rows, where, 8)
    assert store.read_batches(spark, where).count() == 2
