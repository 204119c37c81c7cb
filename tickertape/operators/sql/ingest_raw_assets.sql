-- Topic messages flattened to raw asset rows with wire strings and the ingest stamp.
SELECT id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr,
       vwap24Hr, explorer, ms AS "timestamp", 'tester@host' AS ingestBy, TIMESTAMP '2024-02-01 00:00:00' AS ingestAt
FROM raw_elements WHERE source = 'topic'
