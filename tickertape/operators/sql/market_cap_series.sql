-- Mean market cap per (timestamp, symbol) over all history.
SELECT timezone('UTC', "timestamp") AS "timestamp", symbol,
       CAST(sum(marketCapUsd) AS DOUBLE) / count(*) AS market_cap_usd, count(*) AS rows
FROM asset_history
WHERE "timestamp" IS NOT NULL AND symbol IS NOT NULL
GROUP BY "timestamp", symbol
ORDER BY 1, 2
