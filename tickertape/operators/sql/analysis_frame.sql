-- The history with measures as doubles and the 24-hour change as a fraction.
SELECT id, rank, symbol, name,
       CAST(supply AS DOUBLE) AS supply, CAST(maxSupply AS DOUBLE) AS maxSupply,
       CAST(marketCapUsd AS DOUBLE) AS marketCapUsd, CAST(volumeUsd24Hr AS DOUBLE) AS volumeUsd24Hr,
       CAST(priceUsd AS DOUBLE) AS priceUsd, CAST(changePercent24Hr AS DOUBLE) / 100.0 AS changePercent24Hr,
       CAST(vwap24Hr AS DOUBLE) AS vwap24Hr, explorer,
       timezone('UTC', "timestamp") AS "timestamp", ingestBy, timezone('UTC', ingestAt) AS ingestAt,
       refinedBy, timezone('UTC', refinedAt) AS refinedAt
FROM asset_history
