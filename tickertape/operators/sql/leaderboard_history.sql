-- Top 100 of every instant, one row per asset and instant (latest write).
WITH uniq AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id, "timestamp" ORDER BY _id DESC) AS copy
        FROM asset_history WHERE "timestamp" IS NOT NULL)
    WHERE copy = 1
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY "timestamp" ORDER BY rank ASC NULLS LAST, id ASC NULLS LAST) AS position
    FROM uniq
)
SELECT timezone('UTC', "timestamp") AS "timestamp", CAST(position AS INTEGER) AS position, id, rank, symbol, name,
       CAST(priceUsd AS DOUBLE) AS price_usd, CAST(marketCapUsd AS DOUBLE) AS market_cap_usd
FROM ordered
WHERE position <= 100
