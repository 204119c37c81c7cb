"""Running a Python kernel over the Arrow batches of a DataFrame.

Batches stay inside the input partition that Spark read or shuffled, so a worker holds one
batch at a time whatever the size of the table.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

# Bytes that separate words: space, tab, newline, vertical tab, form feed, carriage return.
# bytes.split() without arguments splits at exactly these.
WHITE_SPACE = (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")


# Rows that a kernel sees at a time: what it makes of them is held in the worker's memory beside the batch.
_ROWS = 500

_KEPT = "tickertape_worker_state"


def once_per_worker(name: str, build: Callable[[], Any]) -> Any:
    """What `build` returns, made once in a Python worker and kept for all its tasks."""
    kept = vars(sys.modules.setdefault(_KEPT, ModuleType(_KEPT)))
    if name not in kept:
        kept[name] = build()
    return kept[name]


def append_columns(df: DataFrame, source: str, kernel: Callable[[pa.Array], dict], schema: str,
                   drop_source: bool = False) -> DataFrame:
    """`df` with the columns that `kernel` computes from each batch of column `source`.

    `schema` declares the new columns, which replace columns of the same name.
    """
    added = _parse_datatype_string(schema)
    names = {f.name for f in added}
    kept = [f for f in df.schema if f.name not in names and not (drop_source and f.name == source)]
    out = StructType([StructField(f.name, f.dataType, True) for f in kept] + list(added))
    kept_names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
            made = kernel(batch.column(source))
            columns = [batch.column(name) for name in kept_names] + [pa.array(made[f.name]) for f in added]
            yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return df.mapInArrow(run, out)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of every text of a batch."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of a sorted partition again, cut only between groups."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        same = int((batch["group"] == batch["group"].iloc[-1]).sum())
        if same < len(batch):
            yield pd.concat([*rest, batch.iloc[:-same]], ignore_index=True)
            rest = []
        elif rest and rest[-1]["group"].iloc[-1] != batch["group"].iloc[-1]:
            yield pd.concat(rest, ignore_index=True)
            rest = []
        rest.append(batch.iloc[len(batch) - same:])
    if rest:
        yield pd.concat(rest, ignore_index=True)
