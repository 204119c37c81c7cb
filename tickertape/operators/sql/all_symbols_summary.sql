-- Per symbol: identity of the oldest row, figures of the newest, row count.
WITH quoted AS (
    SELECT * FROM asset_history WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
), oldest AS (
    SELECT symbol, name, rank, row_number() OVER (
        PARTITION BY symbol ORDER BY "timestamp", rank NULLS LAST, id NULLS LAST, _id DESC) AS pick
    FROM quoted
), newest AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol ORDER BY "timestamp" DESC, rank NULLS LAST, id NULLS LAST, _id DESC) AS pick
    FROM quoted
), counts AS (SELECT symbol, count(*) AS rows FROM quoted GROUP BY symbol)
SELECT o.symbol, o.name, o.rank, CAST(n.priceUsd AS DOUBLE) AS price_usd, CAST(n.supply AS DOUBLE) AS supply,
       CAST(n.maxSupply AS DOUBLE) AS max_supply, CAST(n.marketCapUsd AS DOUBLE) AS market_cap_usd,
       CAST(n.volumeUsd24Hr AS DOUBLE) AS volume_usd_24hr, CAST(n.changePercent24Hr AS DOUBLE) / 100.0 AS change_fraction,
       c.rows
FROM oldest o JOIN newest n ON o.symbol = n.symbol AND o.pick = 1 AND n.pick = 1
JOIN counts c ON c.symbol = o.symbol
