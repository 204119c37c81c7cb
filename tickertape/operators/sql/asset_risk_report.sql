-- Return, volatility and deepest fall of every asset over its daily closes.
WITH closes AS (
    SELECT id, CAST(timezone('UTC', "timestamp") AS DATE) AS day, CAST(priceUsd AS DOUBLE) AS price FROM asset_history
    WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, CAST(timezone('UTC', "timestamp") AS DATE) ORDER BY "timestamp" DESC, _id DESC) = 1
), moves AS (
    SELECT *, price / lag(price) OVER w - 1 AS move, 1 - price / max(price) OVER w AS fall
    FROM closes WHERE price > 0 WINDOW w AS (PARTITION BY id ORDER BY day)
)
SELECT id, count(*) AS days, arg_max(price, day) / arg_min(price, day) - 1 AS total_return,
       stddev_samp(move) AS volatility, max(fall) AS max_drawdown
FROM moves GROUP BY id
