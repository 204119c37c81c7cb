"""The whole flow as one job: publish, refine, extend the history, renew each asset's state.

The job keeps its tables below one folder and can be stopped anywhere.  A run takes the files
and messages that no finished run has taken, writes its share of every table under its own
number and at last lists what it took.  Until then it doesn't count, and the next run, which
has the same number, replaces what it left.

| Table | Holds |
|---|---|
| `topic` | valid landed lines as keyless messages |
| `quarantine` | lines and messages that give no rows, with the reason |
| `history` | refined rows by date, with where each came from |
| `daily` | the state of each asset at the end of each day |
| `state` | the state of each asset; two copies take turns |
| `taken` | the files and offsets of every finished run |

New rows change the daily states of their own dates only, so a run reads no other dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.functions.casts import utc_day
from tickertape.functions.json_checks import outcome_of
from tickertape.operators.refine import refine
from tickertape.schema import REFINED_COLUMNS, REFINED_SCHEMA
from tickertape.sources import history_store as store
from tickertape.sources import responses

_INT, _LONG, _DOUBLE, _TEXT, _TIME = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


# What decides which of several writes of one snapshot row is the latest, field by field:
# stored rows (0) by id, topic messages (1) by broker time, partition and offset, landed
# lines (2) by file and line, and within one value the later element.
WRITTEN = _columns(source=_INT, brokerTime=_TIME, partition=_INT, offset=_LONG, fileName=_TEXT, lineNumber=_INT,
                   element=_INT, storageId=_TEXT)
_HISTORY = T.StructType([*REFINED_SCHEMA.fields, T.StructField("written", WRITTEN)])
_TAKEN = _columns(source=_INT, name=_TEXT, partition=_INT, offset=_LONG)

_FIGURES = ["symbol", "name", "rank", "priceUsd", "changePercent24Hr", "marketCapUsd", "volumeUsd24Hr"]
_DAILY = _columns(id=_TEXT, snapshots=_LONG, first_timestamp=_TIME, last_timestamp=_TIME,
                  figures=T.StructType([REFINED_SCHEMA[name] for name in _FIGURES]))
STATE_SCHEMA = _columns(
    id=_TEXT, symbol=_TEXT, name=_TEXT, rank=_INT, price_usd=_DOUBLE, change_fraction=_DOUBLE, market_cap_usd=_DOUBLE,
    volume_usd_24hr=_DOUBLE, first_timestamp=_TIME, last_timestamp=_TIME, snapshots=_LONG)


def _written(**known) -> F.Column:
    return F.struct(*[known.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name) for field in WRITTEN])


def _not_taken(messages: DataFrame, lines: DataFrame, taken: DataFrame) -> DataFrame:
    """Messages and non-empty landed lines that no finished run has taken, as `written`, topic and value."""
    # One row for each topic partition.
    marks = F.broadcast(taken.where("source = 1").groupBy(F.col("name").alias("topic"), "partition").agg(F.max("offset").alias("done")))
    new = messages.join(marks, ["topic", "partition"], "left").where("done is null or offset > done").select(
        _written(source=F.lit(1), brokerTime=F.col("timestamp"), partition=F.col("partition"), offset=F.col("offset")).alias("written"),
        "topic", "value")
    files = taken.where("source = 2").select(F.col("name").alias("file_name"))
    landed = responses.non_empty(lines.join(files, "file_name", "left_anti")).select(
        _written(source=F.lit(2), fileName=F.col("file_name"), lineNumber=F.col("line_number")).alias("written"),
        F.lit(None).cast("string").alias("topic"), F.encode("value", "UTF-8").alias("value"))
    return new.union(landed)


def _daily_states(rows: DataFrame) -> DataFrame:
    """Per asset and UTC date: its distinct snapshots, the first and last of them, and the figures of the last."""
    once = rows.where("id is not null and timestamp is not null").groupBy("id", "timestamp").agg(
        F.max_by(F.struct(*_FIGURES), "written").alias("figures"))
    return store.with_snapshot_date(once).groupBy("id", store.SNAPSHOT_DATE).agg(
        F.count(F.lit(1)).alias("snapshots"), F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"), F.max_by("figures", "timestamp").alias("figures"))


def _states(daily: DataFrame) -> DataFrame:
    newest = daily.groupBy("id").agg(
        F.max_by("figures", "last_timestamp").alias("f"), F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"), F.sum("snapshots").alias("snapshots"))
    return newest.select(
        "id", "f.symbol", "f.name", "f.rank", F.col("f.priceUsd").cast("double").alias("price_usd"),
        (F.col("f.changePercent24Hr").cast("double") / 100.0).alias("change_fraction"),
        F.col("f.marketCapUsd").cast("double").alias("market_cap_usd"),
        F.col("f.volumeUsd24Hr").cast("double").alias("volume_usd_24hr"), "first_timestamp", "last_timestamp", "snapshots")


def _finished(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """What finished runs took, and how many there were."""
    taken = store.read_increments(spark, f"{root}/taken", _TAKEN)
    last = taken.agg(F.max(F.col(store.BATCH_ID).cast("int"))).first()[0]
    return taken, 0 if last is None else last + 1


def refresh(stored: DataFrame, messages: DataFrame, lines: DataFrame, root: str, actor: str, at) -> None:
    """Takes what is new in `messages` and `lines` into the tables below `root`.

    `stored` is the history from before, which stays where it is.  Files must be complete when
    they land.  A run without anything new changes nothing.
    """
    spark = stored.sparkSession
    taken, run = _finished(spark, root)
    # Kept, so that what arrives from now on is left to the next run, and the JSON check runs once.
    new = _not_taken(messages, lines, taken).withColumn("outcome", outcome_of(F.col("value"))["outcome"]).checkpoint()
    if run and new.isEmpty():
        return

    landed = F.col("written.source") == 2
    published = new.where(landed & (F.col("outcome") != "not_json")).select(
        F.lit(None).cast("binary").alias("key"), "value", "written.fileName", "written.lineNumber")
    store.write_batch(published, f"{root}/topic", run, by_date=False)
    store.write_batch(new.where("outcome != 'ok'").select("written", "topic", "outcome", "value"), f"{root}/quarantine", run, by_date=False)

    parts = [name for name in WRITTEN.names if name != "element"]
    good = new.where("outcome = 'ok'").select("value", *[F.col("written")[name].alias(f"_{name}") for name in parts])
    rows = refine(good, actor, at, keep=[f"_{name}" for name in parts], position="_element")
    rows = rows.select(*REFINED_COLUMNS, F.struct(*[F.col(f"_{name}").alias(name) for name in WRITTEN.names]).alias("written"))
    store.write_batch(rows, f"{root}/history", run)

    history = store.read_batches(spark, f"{root}/history", _HISTORY)
    before = store.with_snapshot_date(stored.select(
        *REFINED_COLUMNS, _written(source=F.lit(0), storageId=F.lower("_id")).alias("written")))
    if run:
        days = [day for (day,) in history.where(F.col(store.BATCH_ID) == str(run)).select(store.SNAPSHOT_DATE).distinct().collect() if day]
        history = history.where(F.col(store.SNAPSHOT_DATE).isin(days))
        before = before.where(utc_day(F.col("timestamp")).isin(days))
    daily = _daily_states(before.unionByName(history.drop(store.BATCH_ID)))
    with store.microsecond_timestamps(spark):
        (daily.hint("rebalance", store.SNAPSHOT_DATE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(store.SNAPSHOT_DATE).parquet(f"{root}/daily"))
    store.write_batch(_states(store.read_by_date(spark, f"{root}/daily", _DAILY)), f"{root}/state", run % 2, by_date=False)

    name = F.when(landed, F.col("written.fileName")).otherwise(F.col("topic"))
    took = new.groupBy("written.source", name.alias("name"), "written.partition").agg(F.max("written.offset").alias("offset"))
    if new.isEmpty():
        took = spark.createDataFrame([(0, None, None, None)], _TAKEN)
    store.write_batch(took, f"{root}/taken", run, by_date=False)


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The state of every asset after the last finished run."""
    _, runs = _finished(spark, root)
    states = store.read_increments(spark, f"{root}/state", STATE_SCHEMA)
    return states.where(F.col(store.BATCH_ID) == str((runs - 1) % 2)).drop(store.BATCH_ID)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The refined rows of all finished runs, with `snapshotDate`."""
    _, runs = _finished(spark, root)
    rows = store.read_batches(spark, f"{root}/history", _HISTORY)
    return rows.where(F.col(store.BATCH_ID).cast("int") < runs).select(*REFINED_COLUMNS, store.SNAPSHOT_DATE)
