-- Consecutive distinct instants of one asset more than 900 seconds apart.
WITH instants AS (
    SELECT DISTINCT id, "timestamp" FROM asset_history WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
), pairs AS (
    SELECT id, "timestamp" AS gap_start, lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") AS gap_end
    FROM instants
)
SELECT id, timezone('UTC', gap_start) AS gap_start, timezone('UTC', gap_end) AS gap_end,
       CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM pairs
WHERE gap_end IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 900
