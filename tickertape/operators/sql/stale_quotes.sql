-- Runs of three or more neighbouring quotes of a feed with equal price and volume.
WITH feeds AS (
    SELECT NULL AS venue, id, "timestamp", priceUsd, volumeUsd24Hr, 0 AS quote_id, _id FROM asset_history
    UNION ALL
    SELECT venue, id, "timestamp", priceUsd, volumeUsd24Hr, quote_id, '' FROM venue_quotes
), once AS (
    SELECT * FROM feeds WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY venue, id, "timestamp" ORDER BY quote_id DESC, _id DESC) = 1
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY venue, id ORDER BY "timestamp")
              - row_number() OVER (PARTITION BY venue, id, priceUsd, volumeUsd24Hr ORDER BY "timestamp") AS run
    FROM once WHERE priceUsd IS NOT NULL AND volumeUsd24Hr IS NOT NULL
)
SELECT venue, id, timezone('UTC', min("timestamp")) AS first_timestamp, timezone('UTC', max("timestamp")) AS last_timestamp,
       count(*) AS snapshots, priceUsd AS price_usd, volumeUsd24Hr AS volume_usd_24hr
FROM marked GROUP BY venue, id, priceUsd, volumeUsd24Hr, run HAVING count(*) >= 3
