-- The formatted leaderboard of the newest snapshot with the change's colour class.
WITH latest AS (
    SELECT * FROM asset_history WHERE "timestamp" = (SELECT max("timestamp") FROM asset_history)
), uniq AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _id DESC) AS copy FROM latest)
    WHERE copy = 1
), board AS (
    SELECT *, row_number() OVER (ORDER BY rank ASC NULLS LAST, id ASC NULLS LAST) AS position,
           CAST(priceUsd AS DOUBLE) AS p, CAST(volumeUsd24Hr AS DOUBLE) AS vol, CAST(vwap24Hr AS DOUBLE) AS vw,
           CAST(changePercent24Hr AS DOUBLE) / 100.0 AS ch
    FROM uniq
)
SELECT rank AS "#", name AS "Name",
       CASE WHEN p > 1 THEN format('{:,.2f}', p) ELSE format('{:,.5f}', p) END AS "Price USD",
       replace(format('{:,.2f}', ch * 100.0), ',', '') || '%' AS "Change Percent 24Hr",
       CASE WHEN vol > 1 THEN format('{:,.2f}', vol) ELSE format('{:,.5f}', vol) END AS "Volume USD 24Hr",
       CASE WHEN vw > 1 THEN format('{:,.2f}', vw) ELSE format('{:,.5f}', vw) END AS "VWAP 24Hr",
       CASE WHEN ch < 0 THEN 'red' WHEN ch > 0 THEN 'green' ELSE 'black' END AS change_class
FROM board
WHERE position <= 100
