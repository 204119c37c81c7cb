"""Readers of the stored tables, always with a declared schema (no inference pass)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertape.schema import (
    HISTORY_SCHEMA,
    HOLDINGS_SCHEMA,
    RESPONSE_LINE_SCHEMA,
    SUMMARY_REQUEST_SCHEMA,
    TOPIC_SCHEMA,
    VENUE_QUOTE_SCHEMA,
)

SCHEMAS = {
    "asset_history": HISTORY_SCHEMA,
    "feed_messages": TOPIC_SCHEMA,
    "response_lines": RESPONSE_LINE_SCHEMA,
    "holdings": HOLDINGS_SCHEMA,
    "summary_requests": SUMMARY_REQUEST_SCHEMA,
    "venue_quotes": VENUE_QUOTE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table of a data folder, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history collection (refined rows plus `_id`) at a Parquet location."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "asset_history")


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def response_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "response_lines")


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdings")


def summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "summary_requests")


def venue_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "venue_quotes")
