-- Unique rows whose market cap is more than 1% away from price x supply (no zero fills).
WITH uniq AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id, "timestamp" ORDER BY _id DESC) AS copy
        FROM asset_history WHERE id IS NOT NULL AND "timestamp" IS NOT NULL)
    WHERE copy = 1
), figures AS (
    SELECT id, "timestamp", symbol, CAST(priceUsd AS DOUBLE) AS p, CAST(supply AS DOUBLE) AS s,
           CAST(marketCapUsd AS DOUBLE) AS c
    FROM uniq
)
SELECT id, timezone('UTC', "timestamp") AS "timestamp", symbol, p AS price_usd, s AS supply, c AS market_cap_usd,
       p * s AS implied_market_cap, (c - p * s) / (p * s) AS relative_gap
FROM figures
WHERE p <> 0 AND s <> 0 AND c <> 0 AND abs((c - p * s) / (p * s)) > 0.01
