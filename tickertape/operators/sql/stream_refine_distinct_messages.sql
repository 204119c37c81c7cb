-- Refined rows of each distinct message value, once.
WITH firsts AS (
    SELECT *, row_number() OVER (PARTITION BY bytes ORDER BY "partition", "offset") AS copy
    FROM (SELECT DISTINCT "partition", "offset", bytes FROM refined_elements WHERE source = 'topic')
)
SELECT id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer, "timestamp", ingestBy, ingestAt, refinedBy, refinedAt FROM refined_elements r
JOIN firsts f ON f."partition" = r."partition" AND f."offset" = r."offset" AND f.copy = 1
WHERE r.source = 'topic'
