-- Every row at the newest instant of the whole table.
SELECT id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer, timezone('UTC', "timestamp") AS "timestamp", ingestBy, timezone('UTC', ingestAt) AS ingestAt, refinedBy, timezone('UTC', refinedAt) AS refinedAt
FROM asset_history
WHERE "timestamp" = (SELECT max("timestamp") FROM asset_history)
