-- Longest unbroken series of a day's instants at which a symbol has no cell.
WITH grid AS (
    SELECT DISTINCT timezone('UTC', "timestamp") AS t, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM asset_history
    WHERE "timestamp" IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY t) AS place FROM grid
), cells AS (
    SELECT DISTINCT symbol, timezone('UTC', "timestamp") AS t FROM asset_history WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
), missing AS (
    SELECT s.symbol, p.day, p.t, p.place - row_number() OVER (PARTITION BY s.symbol, p.day ORDER BY p.t) AS hole
    FROM (SELECT DISTINCT symbol FROM cells) s CROSS JOIN placed p ANTI JOIN cells c ON c.symbol = s.symbol AND c.t = p.t
)
SELECT symbol, day, min(t) AS hole_start, max(t) AS hole_end, count(*) AS instants FROM missing GROUP BY symbol, day, hole
