-- Reported 24-hour change against the change from the price as of 24 hours earlier.
WITH uniq AS (
    SELECT id, "timestamp", priceUsd, changePercent24Hr FROM (
        SELECT *, row_number() OVER (PARTITION BY id, "timestamp" ORDER BY _id DESC) AS copy
        FROM asset_history WHERE id IS NOT NULL AND "timestamp" IS NOT NULL)
    WHERE copy = 1
), targets AS (
    SELECT *, "timestamp" - INTERVAL 24 HOUR AS key FROM uniq
), refs AS (
    SELECT id, "timestamp" AS reference_time, priceUsd AS reference_price FROM uniq
), joined AS (
    SELECT t.id, t."timestamp", r.reference_time, CAST(t.priceUsd AS DOUBLE) AS price_usd,
           CAST(r.reference_price AS DOUBLE) AS reference_price,
           CAST(t.changePercent24Hr AS DOUBLE) AS reported_change,
           (CAST(t.priceUsd AS DOUBLE) / CAST(r.reference_price AS DOUBLE) - 1.0) * 100.0 AS implied_change
    FROM targets t ASOF JOIN refs r ON t.id = r.id AND t.key >= r.reference_time
    WHERE r.reference_time >= t.key - INTERVAL 1 HOUR AND r.reference_price <> 0
)
SELECT id, timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', reference_time) AS reference_time,
       price_usd, reference_price, reported_change, implied_change, reported_change - implied_change AS difference
FROM joined
WHERE abs(reported_change - implied_change) > 1.0
