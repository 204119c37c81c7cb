-- (id, timestamp) keys stored more than once.
SELECT id, timezone('UTC', "timestamp") AS "timestamp", count(*) AS copies, count(DISTINCT ingestAt) AS writes,
       count(DISTINCT struct_pack(rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd,
                                  changePercent24Hr, vwap24Hr, explorer)) > 1 AS conflicting,
       min(_id) AS first_id, max(_id) AS last_id
FROM asset_history
WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY id, "timestamp"
HAVING count(*) > 1
