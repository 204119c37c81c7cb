"""The two long-running applications of the pipeline, as Structured Streaming queries.

    landing folder --publish_landed--> topic --consume--> history (+ quarantine)

`publish_landed` watches the folder where API responses land, validates each
non-empty line as JSON, publishes the valid ones as keyless messages and quarantines
the rest.  `consume` reads the topic from the earliest offset and keeps two queries
running: refined rows appended to the date-partitioned history, and messages that
yield no rows written to a quarantine.  Both keep checkpoints under one root, so a
restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertape.sources import history_store as store
from tickertape.sources import responses, topic
from tickertape.streaming import jobs


def publish_landed(lines: DataFrame, checkpoint: str, quarantine_path: str, *, kafka: dict | None = None,
                   topic_name: str | None = None, archive_path: str | None = None,
                   available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Publishes each new landed line that is valid JSON; quarantines the others with their file.

    `lines` is a stream of (file_name, value), e.g. `sources.responses.stream_landed`.
    Valid lines go to Kafka (`kafka` options and `topic_name`) or, without Kafka, to a
    Parquet archive of topic rows at `archive_path`, written per micro-batch.  The
    archive and the quarantine are replaced when a micro-batch is retried; Kafka
    delivery is at least once, so a retried batch can publish its lines again, which
    `jobs.refine_distinct_messages` absorbs on the consuming side.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = responses.classify_lines(batch).persist()
        try:
            valid = topic.as_messages(checked.where("valid").select("value"))
            if kafka is not None:
                valid.write.format("kafka").options(**kafka).option("topic", topic_name).save()
            else:
                store.write_batch(valid, archive_path, batch_id, by_date=False)
            invalid = checked.where(~F.col("valid")).select("file_name", "value")
            store.write_batch(invalid, quarantine_path, batch_id, by_date=False)
        finally:
            checked.unpersist()

    return jobs.start(lines, write, checkpoint, available_now, interval)


def consume(spark: SparkSession, history_path: str, quarantine_path: str, checkpoint_root: str, actor: str, at,
            *, kafka: dict | None = None, archive_path: str | None = None, available_now: bool = False,
            interval: str = "1 minute") -> list[StreamingQuery]:
    """Starts the consumer: topic to history, and topic to quarantine, each with its own checkpoint."""
    def source() -> DataFrame:
        return topic.stream_topic(spark, archive_path, kafka=kafka)

    return [
        jobs.refine_to_history(source(), history_path, f"{checkpoint_root}/history", actor, at, available_now, interval),
        jobs.quarantine_messages(source(), quarantine_path, f"{checkpoint_root}/quarantine", available_now, interval),
    ]
