-- Every distinct holding valued at the newest price of its exact symbol.
WITH held AS (SELECT DISTINCT * FROM holdings), prices AS (
    SELECT symbol, CAST(priceUsd AS DOUBLE) AS price_usd FROM (
        SELECT symbol, priceUsd, row_number() OVER (
            PARTITION BY symbol ORDER BY "timestamp" DESC, rank NULLS LAST, id NULLS LAST, _id DESC) AS pick
        FROM asset_history WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL)
    WHERE pick = 1 AND symbol <> ''
)
SELECT h.holding_id, h.account_id, h.symbol, h.quantity, p.price_usd, h.quantity * p.price_usd AS value_usd
FROM held h LEFT JOIN prices p ON h.symbol = p.symbol
