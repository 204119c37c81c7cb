-- Unique snapshot rows whose stored rank differs from their place by market cap.
WITH uniq AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id, "timestamp" ORDER BY _id DESC) AS copy
        FROM asset_history WHERE id IS NOT NULL AND "timestamp" IS NOT NULL)
    WHERE copy = 1
), placed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY "timestamp" ORDER BY marketCapUsd DESC, id) AS INTEGER) AS cap_rank
    FROM uniq
)
SELECT timezone('UTC', "timestamp") AS "timestamp", id, symbol, rank, cap_rank, CAST(marketCapUsd AS DOUBLE) AS market_cap_usd
FROM placed
WHERE rank IS NULL OR rank <> cap_rank
