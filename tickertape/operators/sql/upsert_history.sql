-- History and refined topic rows merged per (id, timestamp): newest message first, else latest write.
WITH candidates AS (
    SELECT id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer, "timestamp", ingestBy, ingestAt, refinedBy, refinedAt, 1 AS src, epoch_us(broker_time) AS t, "partition" AS p, "offset" AS o, element AS e, '' AS s
    FROM refined_elements WHERE source = 'topic'
    UNION ALL
    SELECT id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr,
           vwap24Hr, explorer, timezone('UTC', "timestamp"), ingestBy, timezone('UTC', ingestAt), refinedBy,
           timezone('UTC', refinedAt), 0, 0, 0, 0, 0, _id
    FROM asset_history
), picked AS (
    SELECT *, row_number() OVER (PARTITION BY id, "timestamp" ORDER BY src DESC, t DESC, p DESC, o DESC, e DESC,
                                 s DESC) AS pick
    FROM candidates WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer, "timestamp", ingestBy, ingestAt, refinedBy, refinedAt FROM picked WHERE pick = 1
UNION ALL
SELECT id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer, "timestamp", ingestBy, ingestAt, refinedBy, refinedAt FROM candidates WHERE id IS NULL OR "timestamp" IS NULL
