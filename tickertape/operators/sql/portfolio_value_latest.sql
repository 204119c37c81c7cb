-- Per account: distinct holdings, priced holdings and their USD value at the newest prices.
WITH held AS (SELECT DISTINCT * FROM holdings), prices AS (
    SELECT symbol, CAST(priceUsd AS DOUBLE) AS price_usd FROM (
        SELECT symbol, priceUsd, row_number() OVER (
            PARTITION BY symbol ORDER BY "timestamp" DESC, rank NULLS LAST, id NULLS LAST, _id DESC) AS pick
        FROM asset_history WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL)
    WHERE pick = 1 AND symbol <> ''
), valued AS (
    SELECT h.account_id, h.quantity, p.price_usd FROM held h LEFT JOIN prices p ON h.symbol = p.symbol
)
SELECT account_id, count(*) AS holdings,
       count(*) FILTER (WHERE price_usd IS NOT NULL AND quantity IS NOT NULL) AS priced,
       coalesce(sum(quantity * price_usd) FILTER (WHERE price_usd IS NOT NULL AND quantity IS NOT NULL), 0.0) AS value_usd
FROM valued
GROUP BY account_id
