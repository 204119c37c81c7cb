"""Spark refinement equals a plain-Python refinement of the same dirty topic messages."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

import pyarrow.parquet as pq
import pytest

from tickertape.operators.refine import refine
from tickertape.schema import ASSET_FIELDS, MEASURES
from tickertape.sources import tables
from tickertape.testing import compare_rows

ACTOR, AT = "tester@host", "2024-02-01 00:00:00"
RANK = re.compile(r"^\s*([+-]?\d+)(\.\d*)?\s*$", re.ASCII)
_STRIP = " \t\n\r\x0b\x0c"


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return None


def _measure(text):
    if text is None or "_" in text:
        return Decimal("0.00000")
    try:
        d = Decimal(text.strip(_STRIP))
    except InvalidOperation:
        return Decimal("0.00000")
    if not d.is_finite() or d.adjusted() >= 33:
        return Decimal("0.00000")
    with localcontext() as ctx:
        ctx.prec = 80
        q = d.quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 33 else Decimal("0.00000")


def _rank(text):
    m = RANK.match(text) if text is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def python_refine(values):
    rows, skipped = [], 0
    for raw in values:
        try:
            doc = json.loads(raw.decode("utf-8"))
        except (AttributeError, UnicodeDecodeError, ValueError):
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
            continue
        elements = doc["data"]
        if not all(e is None or isinstance(e, dict) for e in elements):
            skipped += 1
            continue
        ms = doc.get("timestamp")
        ts = None
        if isinstance(ms, int) and not isinstance(ms, bool):
            ts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(ms / 1000) if ms >= 0 else -int(-ms / 1000))
        for e in elements:
            f = {k: _text((e or {}).get(k)) for k in ASSET_FIELDS}
            rows.append((f["id"], _rank(f["rank"]), f["symbol"], f["name"],
                         *[_measure(f[m]) for m in MEASURES], f["explorer"] or "N/D", ts))
    return rows, skipped


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_refine_matches_python(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    values = pq.read_table(f"{path}/feed_messages.parquet", columns=["value"]).column("value").to_pylist()
    expected, skipped = python_refine(values)
    assert skipped == 0
    cols = ["id", "rank", "symbol", "name", *MEASURES, "explorer", "timestamp"]
    ours = refine(tables.feed_messages(spark, path), ACTOR, AT).select(*cols)
    problems = compare_rows([tuple(r) for r in ours.collect()], expected)
    assert not problems, problems
