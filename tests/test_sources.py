"""Sources and sinks: landed files read back line by line, topic messages round-trip exactly."""

from pyspark.sql import functions as F

from tickertape.sources import topic


def test_published_messages_read_back_byte_for_byte(spark, tmp_path):
    # Made-up message texts, including non-ASCII, spaces and an empty object.
    texts = ['{"a":1}', ' {"name":"Ĳssel"} ', "{}"]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    topic.publish(topic.as_messages(df), path=str(tmp_path / "topic"))
    back = topic.read_topic(spark, str(tmp_path / "topic"))
    rows = back.select("key", F.col("value").cast("string").alias("text")).collect()
    assert sorted(r.text for r in rows) == sorted(texts)
    assert all(r.key is None for r in rows)
