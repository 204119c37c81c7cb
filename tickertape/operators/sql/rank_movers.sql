-- Rank change between each asset's two newest instants.
WITH at_instant AS (
    SELECT id, "timestamp", rank FROM (
        SELECT id, "timestamp", rank, row_number() OVER (PARTITION BY id, "timestamp" ORDER BY _id DESC) AS copy
        FROM asset_history WHERE id IS NOT NULL AND "timestamp" IS NOT NULL)
    WHERE copy = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC) AS n FROM at_instant
)
SELECT cur.id, timezone('UTC', cur."timestamp") AS "timestamp", cur.rank,
       timezone('UTC', prev."timestamp") AS previous_timestamp, prev.rank AS previous_rank,
       prev.rank - cur.rank AS rank_change
FROM numbered cur JOIN numbered prev ON cur.id = prev.id AND cur.n = 1 AND prev.n = 2
