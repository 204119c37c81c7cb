-- Mean refined price per (timestamp, symbol) over the whole topic.
SELECT "timestamp", symbol, CAST(sum(priceUsd) AS DOUBLE) / count(*) AS price_usd, count(*) AS rows
FROM refined_elements
WHERE source = 'topic' AND "timestamp" IS NOT NULL AND symbol IS NOT NULL
GROUP BY "timestamp", symbol
