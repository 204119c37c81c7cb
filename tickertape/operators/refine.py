"""Refinement: snapshot documents to typed, null-filled, audit-stamped rows.

One stateless, shuffle-free plan serves batch and Structured Streaming alike:

    value -> from_json (one parse) -> explode data -> flatten + envelope time
          -> stamp ingest -> cast measures and rank -> fill defaults
          -> epoch ms to timestamp -> stamp refine

Every step is a built-in expression, so the plan is Project/Generate only and
scales with the number of input partitions (topic partitions or file splits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.functions.casts import epoch_ms_to_timestamp, timestamp_literal, to_measure, to_rank
from tickertape.schema import ASSET_FIELDS, ENVELOPE_SCHEMA, MEASURES, MISSING_EXPLORER, REFINED_COLUMNS

_WRAPPED_SCHEMA = T.StructType([T.StructField("document", ENVELOPE_SCHEMA), T.StructField("end", T.IntegerType())])
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_value(value: Column) -> Column:
    """Message payload as text; binary values are read as UTF-8."""
    return value.cast("string")


def with_envelope(messages: DataFrame, text: Column, name: str = "_envelope") -> DataFrame:
    """`messages` with the envelope of a text that is exactly one JSON object; null for any other text.

    Unknown keys are ignored and keys are case-sensitive; a field whose JSON type does not
    fit (an object for `data`, a quoted `timestamp`) becomes null while the rest is kept.
    An element of `data` that is not an object becomes null and leaves its neighbours alone.
    """
    # Spark's parser stops after the first document.  As a member with another one behind it, the
    # text must end where its document ends; as the only element of an array, it cannot hold a
    # comma that adds members of its own.
    wrapped = F.from_json(F.concat(F.lit('{"document":'), text, F.lit(',"end":1}')), _WRAPPED_SCHEMA, _STRICT)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    # One element that is not an object makes the typed array null; only then is each parsed by itself.
    elements = F.from_json(text, "data array<string>")["data"]
    each = F.transform(elements, lambda element: F.from_json(element, ENVELOPE_SCHEMA["data"].dataType.elementType))
    document = F.col("_parsed.document")
    return messages.withColumn("_parsed", wrapped).withColumn(name, F.when(
        (F.col("_parsed.end") == 1) & document.isNotNull() & alone,
        F.struct(F.coalesce(document["data"], each).alias("data"), document["timestamp"].alias("timestamp")),
    )).drop("_parsed")


def explode_assets(messages: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                   position: str | None = None) -> DataFrame:
    """One row per data element, asset fields as wire strings plus the envelope epoch ms.

    A null, unparsable or non-object value, or data absent, null, empty or not an array,
    gives no rows; a null element gives a row of null fields.  `keep` carries columns of
    the message (partition, offset, ...) onto its rows; `position` names a column for the
    element's index in the array.
    """
    keep = list(keep or [])
    parsed = with_envelope(messages, decode_value(F.col(value_col))).select(*keep, "_envelope")
    exploded = parsed.select(
        *keep,
        F.posexplode(F.col("_envelope.data")).alias("_position", "_asset"),
        F.col("_envelope.timestamp").alias("timestamp"),
    )
    extra = [F.col("_position").alias(position)] if position else []
    return exploded.select(
        *keep, *extra, *[F.col("_asset").getField(f).alias(f) for f in ASSET_FIELDS], "timestamp"
    )


def stamp(df: DataFrame, prefix: str, actor: str, at) -> DataFrame:
    """Adds `<prefix>By` (the `user@host` of the run) and `<prefix>At` (its start time)."""
    return df.withColumns({f"{prefix}By": F.lit(actor), f"{prefix}At": timestamp_literal(at)})


def ingest(messages: DataFrame, actor: str, at, value_col: str = "value",
           keep: list[str] | None = None, position: str | None = None) -> DataFrame:
    """Raw asset rows of a batch or stream of messages, stamped with the ingest actor and time."""
    return stamp(explode_assets(messages, value_col, keep, position), "ingest", actor, at)


def cast_measures(df: DataFrame, scale: int = 5) -> DataFrame:
    """The seven measures as decimal(38, scale), rounded half up; unparsable text or overflow gives null."""
    return df.withColumns({m: to_measure(F.col(m), scale, fill=None) for m in MEASURES})


def cast_rank(df: DataFrame) -> DataFrame:
    """Rank as the integer part of its text; anything else gives null."""
    return df.withColumn("rank", to_rank(F.col("rank")))


def fill_defaults(df: DataFrame, measure_fill: int = 0, explorer_fill: str = MISSING_EXPLORER) -> DataFrame:
    """Null measures become `measure_fill` (type kept) and a null explorer becomes `explorer_fill`."""
    return df.withColumns(
        {m: F.coalesce(F.col(m), F.lit(measure_fill).cast(dict(df.dtypes)[m])) for m in MEASURES}
        | {"explorer": F.coalesce(F.col("explorer"), F.lit(explorer_fill))}
    )


def to_snapshot_time(df: DataFrame) -> DataFrame:
    """The envelope's epoch ms as a whole-second UTC timestamp (truncated toward zero)."""
    return df.withColumn("timestamp", epoch_ms_to_timestamp(F.col("timestamp")))


def refine_raw(raw: DataFrame, actor: str, at, keep: list[str] | None = None) -> DataFrame:
    """Typed, null-filled, audit-stamped rows from raw asset rows, in stored column order.

    Measures become decimal(38,5), rounded half up, with unparsable values stored as 0;
    rank keeps the integer part of its text; a missing explorer becomes 'N/D'; the epoch
    ms becomes a whole-second UTC timestamp.
    """
    keep = list(keep or [])
    refined = (
        raw.transform(cast_measures)
        .transform(cast_rank)
        .transform(fill_defaults)
        .transform(to_snapshot_time)
        .transform(lambda df: stamp(df, "refined", actor, at))
    )
    return refined.select(*keep, *REFINED_COLUMNS)


def refine(messages: DataFrame, actor: str, at, value_col: str = "value",
           keep: list[str] | None = None, position: str | None = None) -> DataFrame:
    """Messages to refined snapshot rows: the whole refinement in one narrow plan."""
    keep = list(keep or []) + ([position] if position else [])
    raw = ingest(messages, actor, at, value_col, keep=[k for k in keep if k != position], position=position)
    return refine_raw(raw, actor, at, keep=keep)
