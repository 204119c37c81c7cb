-- Each account's present holdings put through every stored day's price changes.
WITH rows AS (
    SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM asset_history WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
), named AS (
    SELECT symbol, id FROM rows WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, "rank" NULLS LAST, id) = 1
), newest AS (
    SELECT id, day, CAST(priceUsd AS DOUBLE) AS price FROM rows
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY "timestamp" DESC, _id DESC) = 1
), closes AS (
    SELECT * FROM newest WHERE price > 0
), latest AS (
    SELECT id, arg_max(price, day) AS price FROM closes GROUP BY id
), held AS (
    SELECT DISTINCT ON (holding_id) account_id, quantity, n.id FROM holdings JOIN named n USING (symbol) WHERE quantity IS NOT NULL
), losses AS (
    SELECT account_id, c.day, sum(quantity * l.price * (1 - c.price / b.price)) AS loss
    FROM held JOIN latest l USING (id) JOIN closes c USING (id) JOIN closes b ON b.id = c.id AND b.day = c.day - 1
    GROUP BY account_id, c.day
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY loss DESC) AS place, count(*) OVER (PARTITION BY account_id) AS days FROM losses
), worth AS (
    SELECT account_id, sum(quantity * price) AS value_usd FROM held JOIN latest USING (id) GROUP BY account_id
)
SELECT account_id, any_value(days) AS days, any_value(value_usd) AS value_usd, max(loss) AS worst_loss_usd,
       max(loss) FILTER (place = ceil(days / 20)) AS value_at_risk_usd
FROM placed JOIN worth USING (account_id) GROUP BY account_id
