"""Refinement: golden documents, edge values of casts and envelopes, properties and plan shape."""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from golden import ACTOR, AT
from tickertape.functions.casts import epoch_ms_to_timestamp, to_measure, to_rank
from tickertape.operators.refine import ingest, refine
from tickertape.schema import MEASURES, REFINED_COLUMNS


def test_measure_and_rank_casts(spark):
    cases = [
        ("1.234565", "1.23457", 1), ("-1.234565", "-1.23457", -1), ("0.000005", "0.00001", 0),
        ("0.0000049", "0.00000", 0), ("1.9", "1.90000", 1), ("1e3", "1000.00000", None),
        (" 7 ", "7.00000", 7), ("2147483648", "2147483648.00000", None), ("1e33", None, None),
        ("abc", None, None), ("NaN", None, None), ("1,000", None, None), ("", None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select("s", to_measure(F.col("s"), fill=None).alias("m"), to_rank(F.col("s")).alias("r")).collect()
    for row, (text, measure, rank) in zip(got, cases):
        assert (str(row.m) if row.m is not None else None) == measure, text
        assert row.r == rank, text


def test_epoch_ms_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1704067200999,), (-1500,), (None,), (9223372036854775807,), (253402300799999,)],
                               "ms long")
    got = [r.t for r in df.select(epoch_ms_to_timestamp(F.col("ms")).alias("t")).collect()]
    assert got[0] == dt.datetime(2024, 1, 1, 0, 0, 0)
    assert got[1] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert got[2] is None and got[3] is None
    assert got[4] == dt.datetime(9999, 12, 31, 23, 59, 59)


def test_envelope_edge_cases(spark):
    docs = [
        None, '{"data":[{"id":"z"}],"timestamp":1', '{"timestamp":1}', '{"data":null,"timestamp":1}',
        '{"data":[],"timestamp":1}', '{"data":{"id":"y"},"timestamp":1}', '[{"data":[{"id":"x"}],"timestamp":1}]',
        '{"data":[null],"timestamp":5000}', '{"data":[{"id":"q"}]}', '{"data":[{"id":"q2"}],"timestamp":"5000"}',
        '{"data":[{"id":"u","other":1}],"timestamp":7000,"extra":true}', '{"data":[{"ID":"w"}],"timestamp":1000}',
        '{"data":[{"id":"n","priceUsd":1.50}],"timestamp":1000}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "value string")
    raw = ingest(df, ACTOR, AT).collect()
    ids = sorted(repr(r.id) for r in raw)
    assert ids == sorted(repr(x) for x in [None, "q", "q2", "u", None, "n"])
    by_id = {r.id: r for r in raw if r.id}
    assert by_id["q"].timestamp is None and by_id["q2"].timestamp is None
    assert by_id["u"].timestamp == 7000
    assert by_id["n"].priceUsd == "1.5"
    refined = refine(df, ACTOR, AT).collect()
    assert all(getattr(r, m) is not None for r in refined for m in MEASURES)


asset = st.fixed_dictionaries({}, optional={
    "id": st.text("abc", max_size=3), "rank": st.sampled_from(["1", "2.5", "x", " 3 ", "-4"]),
    "symbol": st.sampled_from(["A", "B", "a"]),
    "priceUsd": st.one_of(st.none(), st.sampled_from(["1.5", "NaN", "1e40", " 2 ", "-"]),
                          st.floats(allow_nan=False, allow_infinity=False, width=32)),
    "supply": st.integers(-10**12, 10**12),
})
envelope = st.fixed_dictionaries({"data": st.lists(st.one_of(st.none(), asset), max_size=5),
                                  "timestamp": st.integers(0, 2**41)})


@settings(max_examples=15, deadline=None)
@given(st.lists(envelope, min_size=1, max_size=6))
def test_rows_out_equal_elements_in(spark, docs):
    df = spark.createDataFrame([(json.dumps(d),) for d in docs], "value string")
    refined = refine(df, ACTOR, AT)
    rows = refined.collect()
    assert len(rows) == sum(len(d["data"]) for d in docs)
    assert all(getattr(r, m) is not None and isinstance(getattr(r, m), Decimal) for r in rows for m in MEASURES)
    again = refine(df.repartition(3), ACTOR, AT).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))


def test_refine_plan_is_narrow_with_one_parse(spark, small_dir):
    from tickertape.sources import tables

    plan = refine(tables.feed_messages(spark, small_dir), ACTOR, AT)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The whole document is parsed once; the other two parses are those of odd elements, behind a condition.
    assert plan.count("from_json(StructField(document") == 1 and plan.count("from_json") == 3
    assert list(refine(tables.feed_messages(spark, small_dir), ACTOR, AT).columns) == REFINED_COLUMNS
