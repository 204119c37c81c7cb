-- Per symbol and UTC day: open, close, low, high, mean price and rows.
WITH quoted AS (
    SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day
    FROM asset_history WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
), opening AS (
    SELECT symbol, day, priceUsd, row_number() OVER (
        PARTITION BY symbol, day ORDER BY "timestamp", rank NULLS LAST, id NULLS LAST, _id DESC) AS pick
    FROM quoted
), closing AS (
    SELECT symbol, day, priceUsd, row_number() OVER (
        PARTITION BY symbol, day ORDER BY "timestamp" DESC, rank NULLS LAST, id NULLS LAST, _id DESC) AS pick
    FROM quoted
), bars AS (
    SELECT symbol, day, min(priceUsd) AS low, max(priceUsd) AS high, sum(priceUsd) AS total, count(*) AS rows
    FROM quoted GROUP BY symbol, day
)
SELECT b.symbol, b.day, CAST(o.priceUsd AS DOUBLE) AS open, CAST(c.priceUsd AS DOUBLE) AS close,
       CAST(b.low AS DOUBLE) AS low, CAST(b.high AS DOUBLE) AS high, CAST(b.total AS DOUBLE) / b.rows AS mean, b.rows
FROM bars b
JOIN opening o ON o.symbol = b.symbol AND o.day = b.day AND o.pick = 1
JOIN closing c ON c.symbol = b.symbol AND c.day = b.day AND c.pick = 1
