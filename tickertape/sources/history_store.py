"""History tables on Parquet, and the external document store.

Layout: Parquet partitioned by `snapshotDate` (the UTC date of the snapshot), so date
filters prune whole folders, with timestamps stored as microsecond values so the scan
can skip row groups by timestamp statistics.

Appends are idempotent per batch: a batch is written with dynamic partition overwrite
into partitions (snapshotDate, batchId), so a retried micro-batch or a re-run job
replaces its own earlier attempt instead of adding a second copy.  The stored history
can also be layered: an immutable base table plus an append log of batches, read
together, so an append never rewrites the base.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.functions.casts import utc_day
from tickertape.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, REFINED_COLUMNS, REFINED_SCHEMA

SNAPSHOT_DATE = "snapshotDate"
BATCH_ID = "batchId"

_TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"


@contextlib.contextmanager
def microsecond_timestamps(spark: SparkSession):
    """Writes inside the block store timestamps as INT64 microseconds (not INT96)."""
    previous = spark.conf.get(_TIMESTAMP_TYPE_CONF, None)
    spark.conf.set(_TIMESTAMP_TYPE_CONF, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_TIMESTAMP_TYPE_CONF)
        else:
            spark.conf.set(_TIMESTAMP_TYPE_CONF, previous)


def with_snapshot_date(df: DataFrame, time: str = "timestamp") -> DataFrame:
    """Adds `snapshotDate`, the UTC date of the column `time` (null when the time is)."""
    return df.withColumn(SNAPSHOT_DATE, utc_day(F.col(time)))


def write_by_date(df: DataFrame, path: str, time: str = "timestamp") -> None:
    """Writes a whole table partitioned by snapshot date, replacing what was at `path`.

    Rows are rebalanced by date before writing: each task writes one or a few date
    folders, and adaptive execution splits a large day over several tasks and merges
    small ones, without a sampling pass over the input.  Sorting by time inside each
    file keeps row-group statistics tight for time filters.
    """
    out = with_snapshot_date(df, time)
    with microsecond_timestamps(df.sparkSession):
        (out.hint("rebalance", SNAPSHOT_DATE)
            .sortWithinPartitions(SNAPSHOT_DATE, time)
            .write.mode("overwrite").partitionBy(SNAPSHOT_DATE).parquet(path))


def write_batch(df: DataFrame, path: str, batch_id, by_date: bool = True) -> None:
    """Writes one batch into partitions (snapshotDate, batchId), replacing an earlier attempt.

    Rows are brought together by date first, so a batch gives each date few files whatever
    the number of tasks.  With `by_date=False` the batch is partitioned by `batchId` only
    (for tables without a snapshot time, such as quarantines and per-batch increments).
    """
    out = with_snapshot_date(df).hint("rebalance", SNAPSHOT_DATE) if by_date else df
    out = out.withColumn(BATCH_ID, F.lit(str(batch_id)))
    parts = [SNAPSHOT_DATE, BATCH_ID] if by_date else [BATCH_ID]
    with microsecond_timestamps(df.sparkSession):
        (out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts).parquet(path))


def read_increments(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by `write_batch(..., by_date=False)`; empty if nothing was written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_ID, T.StringType(), True)])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:  # the path does not exist yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], full)


def _with_partitions(schema: T.StructType, batch: bool) -> T.StructType:
    fields = list(schema.fields) + [T.StructField(SNAPSHOT_DATE, T.DateType(), True)]
    if batch:
        fields.append(T.StructField(BATCH_ID, T.StringType(), True))
    return T.StructType(fields)


def read_by_date(spark: SparkSession, path: str, schema: T.StructType = HISTORY_SCHEMA) -> DataFrame:
    """A table written by `write_by_date`, with `snapshotDate` as a prunable column."""
    return spark.read.schema(_with_partitions(schema, False)).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType = REFINED_SCHEMA) -> DataFrame:
    """A table written by `write_batch`, with `snapshotDate` and `batchId` columns.

    A location no batch has been written to yet reads as an empty table.
    """
    full = _with_partitions(schema, True)
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:  # the path does not exist yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], full)


def read_layered(spark: SparkSession, base: DataFrame, log_path: str, keep_storage_id: bool = False) -> DataFrame:
    """The history as stored: the base table followed by every appended batch of the log."""
    columns = HISTORY_COLUMNS if keep_storage_id else REFINED_COLUMNS
    schema = HISTORY_SCHEMA if keep_storage_id else REFINED_SCHEMA
    return base.select(*columns).unionByName(read_batches(spark, log_path, schema).select(*columns))


def object_ids(*parts) -> F.Column:
    """Deterministic 24-hex document ids: 8 hex of the write time, 16 hex of a hash of the row's origin.

    A retried write gives every document the same id, so a store that upserts by id
    stays free of copies.
    """
    seconds = F.lpad(F.lower(F.hex(F.unix_seconds(parts[0]))), 8, "0")
    origin = F.substring(F.sha2(F.concat_ws("/", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts[1:]]), 256), 1, 16)
    return F.concat(seconds, origin)


def numbered_object_ids(written_at, write, place) -> F.Column:
    """24-hex document ids that sort by write: 8 hex of the write time, 6 of the write's number, 10 of the row's place in it."""
    parts = [(F.unix_seconds(written_at), 8), (write, 6), (place, 10)]
    return F.concat(*[F.lpad(F.lower(F.hex(part.cast("long"))), width, "0") for part, width in parts])


def write_documents(df: DataFrame, batch_id, *, fmt: str = "parquet", path: str | None = None,
                    options: dict | None = None) -> None:
    """Appends one batch of documents to the document store.

    With `fmt='mongodb'` the MongoDB Spark connector writes to the collection named in
    `options` (`connection.uri`, `database`, `collection`); documents carry
    deterministic `_id`s, so the connector's replace-by-id makes a retry harmless.
    Otherwise the store is Parquet at `path`, written per batch like the history.
    """
    if fmt == "parquet":
        write_batch(df, path, batch_id)
    else:
        df.write.format(fmt).mode("append").options(**(options or {})).save()


def read_documents(spark: SparkSession, *, fmt: str = "parquet", path: str | None = None,
                   options: dict | None = None) -> DataFrame:
    """Reads the whole document store back with the history schema (no inference)."""
    if fmt == "parquet":
        return read_batches(spark, path, HISTORY_SCHEMA).select(*HISTORY_COLUMNS)
    return spark.read.format(fmt).schema(HISTORY_SCHEMA).options(**(options or {})).load()
