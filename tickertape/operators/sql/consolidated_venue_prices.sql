-- One price per asset and poll: every venue's newest quote of the last 24 hours, weighted by volume.
WITH polled AS (
    SELECT * FROM venue_quotes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY venue, id, "timestamp" ORDER BY quote_id DESC) = 1
), good AS (
    SELECT id, venue, "timestamp" AS seen, CAST(priceUsd AS DOUBLE) AS price, CAST(volumeUsd24Hr AS DOUBLE) AS volume
    FROM polled WHERE priceUsd > 0 AND volumeUsd24Hr > 0
), listed AS (
    SELECT id, "timestamp" AS seen, CAST(priceUsd AS DOUBLE) AS price FROM asset_history
    WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND priceUsd > 0
    QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY _id DESC) = 1
), asked AS (
    SELECT * FROM (SELECT DISTINCT id, seen FROM good) JOIN (SELECT DISTINCT id, venue FROM good) USING (id)
), priced AS (
    SELECT a.id, a.seen, count(*) AS venues, sum(g.price * g.volume) / sum(g.volume) AS price_usd, min(g.price) AS low_usd, max(g.price) AS high_usd
    FROM asked a ASOF JOIN good g ON a.id = g.id AND a.venue = g.venue AND a.seen >= g.seen
    WHERE g.seen >= a.seen - INTERVAL 24 HOUR GROUP BY a.id, a.seen
), compared AS (
    SELECT p.*, CASE WHEN l.seen >= p.seen - INTERVAL 24 HOUR THEN l.price END AS listed_price_usd
    FROM priced p ASOF LEFT JOIN listed l ON p.id = l.id AND p.seen >= l.seen
)
SELECT id, timezone('UTC', seen) AS "timestamp", venues, price_usd, low_usd, high_usd, listed_price_usd, price_usd / listed_price_usd AS ratio FROM compared
