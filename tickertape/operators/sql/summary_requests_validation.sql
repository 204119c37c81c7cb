-- Requests the asset summary cannot answer, with the first reason that applies.
WITH answered AS (
    SELECT DISTINCT r.request_id
    FROM summary_requests r JOIN asset_history h
      ON h.symbol = r.symbol AND h."timestamp" IS NOT NULL
     AND CAST(timezone('UTC', h."timestamp") AS DATE) BETWEEN r.start_date AND r.end_date
)
SELECT request_id,
       CASE WHEN symbol IS NULL THEN 'null_symbol' WHEN start_date IS NULL THEN 'null_start'
            WHEN end_date IS NULL THEN 'null_end' WHEN start_date > end_date THEN 'start_after_end'
            ELSE 'no_rows' END AS reason
FROM summary_requests
WHERE request_id NOT IN (SELECT request_id FROM answered)
