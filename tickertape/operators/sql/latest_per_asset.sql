-- Newest row of every asset: greatest timestamp, then greatest _id.
SELECT id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer, timezone('UTC', "timestamp") AS "timestamp", ingestBy, timezone('UTC', ingestAt) AS ingestAt, refinedBy, timezone('UTC', refinedAt) AS refinedAt
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, _id DESC) AS pick
    FROM asset_history WHERE id IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE pick = 1
