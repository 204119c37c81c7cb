-- Rows dated the current UTC date.
SELECT id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer, timezone('UTC', "timestamp") AS "timestamp", ingestBy, timezone('UTC', ingestAt) AS ingestAt, refinedBy, timezone('UTC', refinedAt) AS refinedAt
FROM asset_history
WHERE CAST(timezone('UTC', "timestamp") AS DATE) = CAST(timezone('UTC', now()) AS DATE)
