-- Per instant, unique assets that fell, rose or stayed flat.
WITH per_key AS (
    SELECT id, "timestamp", max(_id) AS last_id FROM asset_history WHERE "timestamp" IS NOT NULL GROUP BY id, "timestamp"
)
SELECT timezone('UTC', k."timestamp") AS "timestamp",
       count(*) FILTER (WHERE h.changePercent24Hr < 0) AS red,
       count(*) FILTER (WHERE h.changePercent24Hr > 0) AS green,
       count(*) FILTER (WHERE h.changePercent24Hr = 0) AS black
FROM per_key k JOIN asset_history h ON h._id = k.last_id
GROUP BY k."timestamp"
