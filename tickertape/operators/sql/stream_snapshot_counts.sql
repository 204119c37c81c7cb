-- Per refined instant: rows, distinct assets and messages that gave rows.
SELECT "timestamp", count(*) AS rows, count(DISTINCT id) AS assets,
       count(DISTINCT ("partition", "offset")) AS messages
FROM refined_elements
WHERE source = 'topic' AND "timestamp" IS NOT NULL
GROUP BY "timestamp"
