-- Summary of the best-ranked symbol over the newest stored date, quantity 0.
WITH newest_day AS (
    SELECT CAST(timezone('UTC', max("timestamp")) AS DATE) AS day FROM asset_history
), best AS (
    SELECT symbol, min(rank) AS best_rank FROM asset_history GROUP BY symbol
), pick AS (
    SELECT symbol FROM best ORDER BY best_rank ASC NULLS LAST, symbol ASC NULLS LAST LIMIT 1
), selected AS (
    SELECT h.* FROM asset_history h JOIN pick ON h.symbol = pick.symbol CROSS JOIN newest_day
    WHERE h."timestamp" IS NOT NULL AND CAST(timezone('UTC', h."timestamp") AS DATE) = newest_day.day
), oldest AS (
    SELECT name, rank FROM selected
    ORDER BY "timestamp", rank NULLS LAST, id NULLS LAST, _id DESC LIMIT 1
), newest AS (
    SELECT * FROM selected
    ORDER BY "timestamp" DESC, rank NULLS LAST, id NULLS LAST, _id DESC LIMIT 1
), answer AS (
    SELECT 0.0 AS quantity, n.symbol, o.name, o.rank,
           CAST(n.priceUsd AS DOUBLE) AS price_usd, CAST(n.changePercent24Hr AS DOUBLE) / 100.0 AS change_fraction,
           CAST(n.supply AS DOUBLE) AS supply, CAST(n.maxSupply AS DOUBLE) AS max_supply,
           CAST(n.marketCapUsd AS DOUBLE) AS market_cap_usd, CAST(n.volumeUsd24Hr AS DOUBLE) AS volume_usd_24hr
    FROM newest n CROSS JOIN oldest o
)
SELECT CAST(quantity AS DOUBLE) AS quantity, quantity * price_usd AS value_usd, symbol, name, rank, price_usd,
       change_fraction, supply, max_supply, market_cap_usd, volume_usd_24hr,
       CASE WHEN price_usd > 1 THEN format('{:,.2f}', price_usd) ELSE format('{:,.5f}', price_usd) END AS price_text,
       format('{:,.2f}', change_fraction * 100.0) || '%' AS change_text,
       format('{:,.2f}', supply) AS supply_text, format('{:,.2f}', max_supply) AS max_supply_text,
       format('{:,.2f}', market_cap_usd) AS market_cap_text, format('{:,.2f}', volume_usd_24hr) AS volume_text
FROM answer
