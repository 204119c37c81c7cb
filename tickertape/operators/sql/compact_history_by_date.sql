-- Every stored row with its UTC snapshot date.
SELECT _id, id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr,
       vwap24Hr, explorer, timezone('UTC', "timestamp") AS "timestamp", ingestBy, timezone('UTC', ingestAt) AS ingestAt,
       refinedBy, timezone('UTC', refinedAt) AS refinedAt, CAST(timezone('UTC', "timestamp") AS DATE) AS snapshotDate
FROM asset_history
