-- Per account and UTC day: holdings valued at each symbol's closing price of the day.
WITH held AS (SELECT DISTINCT * FROM holdings WHERE quantity IS NOT NULL AND symbol IS NOT NULL), closes AS (
    SELECT symbol, day, CAST(priceUsd AS DOUBLE) AS close FROM (
        SELECT symbol, priceUsd, CAST(timezone('UTC', "timestamp") AS DATE) AS day, row_number() OVER (
            PARTITION BY symbol, CAST(timezone('UTC', "timestamp") AS DATE)
            ORDER BY "timestamp" DESC, rank NULLS LAST, id NULLS LAST, _id DESC) AS pick
        FROM asset_history WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL)
    WHERE pick = 1
)
SELECT h.account_id, c.day, count(*) AS priced, sum(h.quantity * c.close) AS value_usd
FROM held h JOIN closes c ON c.symbol = h.symbol
GROUP BY h.account_id, c.day
