-- Trailing 24-hour mean price at each unique (id, timestamp).
WITH uniq AS (
    SELECT id, "timestamp", priceUsd FROM (
        SELECT *, row_number() OVER (PARTITION BY id, "timestamp" ORDER BY _id DESC) AS copy
        FROM asset_history WHERE id IS NOT NULL AND "timestamp" IS NOT NULL)
    WHERE copy = 1
)
SELECT id, timezone('UTC', "timestamp") AS "timestamp", CAST(priceUsd AS DOUBLE) AS price_usd,
       CAST(sum(priceUsd) OVER w AS DOUBLE) / count(*) OVER w AS avg_24h, count(*) OVER w AS window_rows
FROM uniq
WINDOW w AS (PARTITION BY id ORDER BY "timestamp"
             RANGE BETWEEN (INTERVAL '24 hours' - INTERVAL '1 microsecond') PRECEDING AND CURRENT ROW)
