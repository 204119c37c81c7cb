-- Each asset's state after landed lines and topic messages joined the stored history.
WITH candidates AS (
    SELECT id, symbol, name, rank, priceUsd, changePercent24Hr, marketCapUsd, volumeUsd24Hr, "timestamp",
           CASE source WHEN 'line' THEN 2 ELSE 1 END AS src, broker_time AS t, "partition" AS p, "offset" AS o,
           file_name AS f, line_number AS l, element AS e, '' AS s
    FROM refined_elements
    UNION ALL
    SELECT id, symbol, name, rank, priceUsd, changePercent24Hr, marketCapUsd, volumeUsd24Hr,
           timezone('UTC', "timestamp"), 0, NULL, 0, 0, '', 0, 0, _id
    FROM asset_history
), once AS (
    SELECT * FROM candidates WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY src DESC, t DESC, p DESC, o DESC, f DESC, l DESC,
                               e DESC, s DESC) = 1
), spans AS (
    SELECT *, min("timestamp") OVER (PARTITION BY id) AS first_timestamp, count(*) OVER (PARTITION BY id) AS snapshots
    FROM once
)
SELECT id, symbol, name, rank, CAST(priceUsd AS DOUBLE) AS price_usd,
       CAST(changePercent24Hr AS DOUBLE) / 100 AS change_fraction, CAST(marketCapUsd AS DOUBLE) AS market_cap_usd,
       CAST(volumeUsd24Hr AS DOUBLE) AS volume_usd_24hr, first_timestamp, "timestamp" AS last_timestamp, snapshots
FROM spans
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC) = 1
