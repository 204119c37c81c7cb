-- Per topic partition: messages, offset range, holes, null values, broker time span.
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       timezone('UTC', min("timestamp")) AS first_time, timezone('UTC', max("timestamp")) AS last_time
FROM feed_messages
GROUP BY topic, "partition"
