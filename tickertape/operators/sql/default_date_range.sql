-- UTC date of the newest snapshot, as start and end of the default range.
SELECT CAST(timezone('UTC', max("timestamp")) AS DATE) AS start_date,
       CAST(timezone('UTC', max("timestamp")) AS DATE) AS end_date
FROM asset_history
HAVING max("timestamp") IS NOT NULL
