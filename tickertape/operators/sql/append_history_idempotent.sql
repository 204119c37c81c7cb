-- The stored history followed by one copy of the refined topic batch.
SELECT id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr,
       explorer, timezone('UTC', "timestamp") AS "timestamp", ingestBy, timezone('UTC', ingestAt) AS ingestAt,
       refinedBy, timezone('UTC', refinedAt) AS refinedAt
FROM asset_history
UNION ALL
SELECT id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer, "timestamp", ingestBy, ingestAt, refinedBy, refinedAt FROM refined_elements WHERE source = 'topic'
