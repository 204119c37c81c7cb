-- Prices of the five leading symbols on a shared axis, last cell carried forward.
WITH best AS (
    SELECT symbol, min(rank) AS best_rank FROM asset_history WHERE symbol IS NOT NULL GROUP BY symbol
), ordered AS (
    SELECT symbol, row_number() OVER (ORDER BY best_rank ASC NULLS LAST, symbol) AS n FROM best
), first_of_case AS (
    SELECT symbol, n, row_number() OVER (PARTITION BY upper(symbol) ORDER BY n) AS variant FROM ordered
), chosen AS (
    SELECT symbol FROM first_of_case WHERE variant = 1 ORDER BY n LIMIT 5
), cells AS (
    SELECT "timestamp", symbol, CAST(sum(priceUsd) AS DOUBLE) / count(*) AS price_usd
    FROM asset_history
    WHERE "timestamp" IS NOT NULL AND symbol IN (SELECT symbol FROM chosen)
    GROUP BY "timestamp", symbol
), axis AS (
    SELECT DISTINCT "timestamp" FROM cells
), grid AS (
    SELECT a."timestamp", c.symbol FROM axis a CROSS JOIN chosen c
), carried AS (
    SELECT g."timestamp", g.symbol, cell."timestamp" AS source_time, cell.price_usd
    FROM grid g ASOF LEFT JOIN cells cell ON g.symbol = cell.symbol AND g."timestamp" >= cell."timestamp"
)
SELECT timezone('UTC', "timestamp") AS "timestamp", symbol, price_usd, source_time < "timestamp" AS filled
FROM carried
WHERE source_time IS NOT NULL
