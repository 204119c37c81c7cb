-- Topic messages refined into typed, filled, stamped rows.
SELECT id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, explorer, "timestamp", ingestBy, ingestAt, refinedBy, refinedAt FROM refined_elements WHERE source = 'topic'
