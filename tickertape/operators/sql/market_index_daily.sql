-- Daily return of all assets weighted by the day before's market cap, chained from 100.
WITH RECURSIVE closes AS (
    SELECT id, CAST(timezone('UTC', "timestamp") AS DATE) AS day, CAST(priceUsd AS DOUBLE) AS price, CAST(marketCapUsd AS DOUBLE) AS cap
    FROM asset_history WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, CAST(timezone('UTC', "timestamp") AS DATE) ORDER BY "timestamp" DESC, _id DESC) = 1
), good AS (
    SELECT * FROM closes WHERE price > 0 AND cap > 0
), days AS (
    SELECT g.day, count(b.id) AS members, sum(g.cap) AS market_cap_usd,
           sum(b.cap * (g.price / b.price - 1)) / sum(b.cap) AS daily_return, row_number() OVER (ORDER BY g.day) AS place
    FROM good g LEFT JOIN good b ON b.id = g.id AND b.day = g.day - 1 GROUP BY g.day
), chained AS (
    SELECT *, CAST(100 AS DOUBLE) AS index_level FROM days WHERE place = 1
    UNION ALL
    SELECT d.*, c.index_level * (1 + coalesce(d.daily_return, 0)) FROM chained c JOIN days d ON d.place = c.place + 1
)
SELECT day, members, market_cap_usd, daily_return, index_level FROM chained
