-- Top 100 by rank of the newest snapshot, one row per asset (latest write).
WITH latest AS (
    SELECT * FROM asset_history WHERE "timestamp" = (SELECT max("timestamp") FROM asset_history)
), uniq AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _id DESC) AS copy FROM latest)
    WHERE copy = 1
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY rank ASC NULLS LAST, id ASC NULLS LAST) AS position FROM uniq
)
SELECT CAST(position AS INTEGER) AS position, id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer, timezone('UTC', "timestamp") AS "timestamp", ingestBy, timezone('UTC', ingestAt) AS ingestAt, refinedBy, timezone('UTC', refinedAt) AS refinedAt
FROM ordered
WHERE position <= 100
