-- Price moves of more than a tenth between neighbouring snapshots of an asset, zero prices passed over.
WITH once AS (
    SELECT id, "timestamp", symbol, priceUsd FROM refined_elements
    WHERE source = 'topic' AND id IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY "partition" DESC, "offset" DESC, element DESC) = 1
), neighbours AS (
    SELECT *, lag("timestamp") OVER w AS previous_timestamp, lag(priceUsd) OVER w AS previous
    FROM once WHERE priceUsd > 0 WINDOW w AS (PARTITION BY id ORDER BY "timestamp")
)
SELECT id, "timestamp", symbol, CAST(priceUsd AS DOUBLE) AS price_usd, previous_timestamp,
       CAST(previous AS DOUBLE) AS previous_price_usd, CAST(priceUsd AS DOUBLE) / CAST(previous AS DOUBLE) - 1 AS change
FROM neighbours WHERE 10 * abs(priceUsd - previous) > previous
