-- Share of total market cap over every asset's newest row.
WITH latest AS (
    SELECT id, symbol, CAST(marketCapUsd AS DOUBLE) AS market_cap_usd FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, _id DESC) AS pick
        FROM asset_history WHERE id IS NOT NULL AND "timestamp" IS NOT NULL)
    WHERE pick = 1
), shares AS (
    SELECT id, symbol, market_cap_usd,
           CASE WHEN sum(market_cap_usd) OVER () <> 0 THEN market_cap_usd / sum(market_cap_usd) OVER () END AS share
    FROM latest
)
SELECT id, symbol, market_cap_usd, share,
       CAST(row_number() OVER (ORDER BY share DESC NULLS LAST, id) AS INTEGER) AS position
FROM shares
