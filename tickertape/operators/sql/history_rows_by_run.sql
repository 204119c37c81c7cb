-- Per writing run: rows, snapshot span and replays of earlier runs.
WITH marked AS (
    SELECT *, min(ingestAt) OVER (PARTITION BY id, "timestamp") AS first_write FROM asset_history
)
SELECT ingestBy, timezone('UTC', ingestAt) AS ingestAt, count(*) AS rows,
       timezone('UTC', min("timestamp")) AS first_timestamp, timezone('UTC', max("timestamp")) AS last_timestamp,
       count(*) FILTER (WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND ingestAt > first_write) AS replayed
FROM marked
GROUP BY ingestBy, ingestAt
