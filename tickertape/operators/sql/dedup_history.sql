-- One row per (id, timestamp), the latest write; rows with a null key kept.
SELECT _id, id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer, timezone('UTC', "timestamp") AS "timestamp", ingestBy, timezone('UTC', ingestAt) AS ingestAt, refinedBy, timezone('UTC', refinedAt) AS refinedAt FROM (
    SELECT *, row_number() OVER (PARTITION BY id, "timestamp" ORDER BY _id DESC) AS copy
    FROM asset_history WHERE id IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE copy = 1
UNION ALL
SELECT _id, id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer, timezone('UTC', "timestamp") AS "timestamp", ingestBy, timezone('UTC', ingestAt) AS ingestAt, refinedBy, timezone('UTC', refinedAt) AS refinedAt FROM asset_history WHERE id IS NULL OR "timestamp" IS NULL
