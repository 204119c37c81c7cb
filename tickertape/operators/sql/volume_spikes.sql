-- Snapshots with more than twice the asset's median volume of the seven days before.
WITH once AS (
    SELECT id, "timestamp", symbol, CAST(volumeUsd24Hr AS DOUBLE) AS volume FROM asset_history
    WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY _id DESC) = 1
), framed AS (
    SELECT *, median(volume) OVER (PARTITION BY id ORDER BY "timestamp"
                                   RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS usual
    FROM once WHERE volume > 0
)
SELECT id, timezone('UTC', "timestamp") AS "timestamp", symbol, volume AS volume_usd_24hr, usual AS median_volume, volume / usual AS ratio
FROM framed WHERE volume > 2 * usual
