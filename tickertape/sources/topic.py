"""The message topic: reading (batch or stream) and publishing keyless messages.

On a cluster the topic is Kafka (`format('kafka')`, given its options).  The same rows
can also sit in Parquet files with the Kafka source layout, which is how a topic is
archived and how the tests feed it; both paths yield the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.schema import TOPIC_SCHEMA


def read_topic(spark: SparkSession, path: str | None = None, *, kafka: dict | None = None,
               file_name: str | None = None) -> DataFrame:
    """A batch of topic rows: from Kafka (earliest to latest offsets) or from archived files."""
    if kafka is not None:
        options = {"startingOffsets": "earliest", "endingOffsets": "latest"} | kafka
        return spark.read.format("kafka").options(**options).load()
    reader = spark.read.schema(TOPIC_SCHEMA)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(path)


def stream_topic(spark: SparkSession, path: str | None = None, *, kafka: dict | None = None,
                 file_name: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of topic rows from the earliest offset: Kafka, or archived files as they land."""
    if kafka is not None:
        options = {"startingOffsets": "earliest", "failOnDataLoss": "true"} | kafka
        return spark.readStream.format("kafka").options(**options).load()
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def as_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Keyless topic messages: a null key and the value as bytes."""
    value = F.col(value_col)
    if dict(df.dtypes)[value_col] != "binary":
        value = F.encode(value, "UTF-8")
    return df.select(F.lit(None).cast("binary").alias("key"), value.alias("value"))


def publish(messages: DataFrame, *, kafka: dict | None = None, topic: str | None = None,
            path: str | None = None) -> None:
    """Sends keyless messages to a Kafka topic, or archives them as Parquet at `path`."""
    if kafka is not None:
        messages.write.format("kafka").options(**kafka).option("topic", topic).save()
    else:
        messages.write.mode("append").parquet(path)
