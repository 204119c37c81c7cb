-- Newest refined row of every asset: greatest time, then partition, offset, element.
SELECT id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer, "timestamp", ingestBy, ingestAt, refinedBy, refinedAt FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC,
                                 element DESC) AS pick
    FROM refined_elements WHERE source = 'topic' AND id IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE pick = 1
