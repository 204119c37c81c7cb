-- Per instant: rows, distinct assets, total cap over unique (id, timestamp), null ranks.
WITH per_key AS (
    SELECT id, "timestamp", count(*) AS n, count(*) FILTER (WHERE rank IS NULL) AS null_rank, max(_id) AS last_id
    FROM asset_history WHERE "timestamp" IS NOT NULL GROUP BY id, "timestamp"
)
SELECT timezone('UTC', k."timestamp") AS "timestamp", CAST(sum(k.n) AS BIGINT) AS rows, count(k.id) AS assets,
       CAST(sum(h.marketCapUsd) AS DECIMAL(38,5)) AS total_market_cap, CAST(sum(k.null_rank) AS BIGINT) AS null_ranks
FROM per_key k JOIN asset_history h ON h._id = k.last_id
GROUP BY k."timestamp"
