-- Each holding's gain from the price known at its last update to the newest one.
WITH prices AS (
    SELECT symbol, "timestamp" AS t, CAST(priceUsd AS DOUBLE) AS price FROM asset_history
    WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY rank ASC NULLS LAST, id ASC NULLS LAST, _id DESC) = 1
), newest AS (
    SELECT symbol, arg_max(price, t) AS price_now FROM prices GROUP BY symbol
), held AS (
    SELECT DISTINCT ON (holding_id) * FROM holdings
)
SELECT h.holding_id, h.account_id, h.symbol, h.quantity, timezone('UTC', h.updated_at) AS updated_at, p.price AS price_then, n.price_now,
       h.quantity * (n.price_now - p.price) AS gain_usd
FROM held h ASOF LEFT JOIN prices p ON p.symbol = h.symbol AND p.t <= h.updated_at LEFT JOIN newest n ON n.symbol = h.symbol
