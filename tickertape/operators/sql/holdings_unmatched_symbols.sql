-- Holding symbols with no exact stored symbol, and the stored symbols they match loosely.
WITH held AS (SELECT DISTINCT * FROM holdings WHERE symbol IS NOT NULL), per_symbol AS (
    SELECT symbol, count(*) AS holdings FROM held GROUP BY symbol
), stored AS (
    SELECT DISTINCT symbol FROM asset_history WHERE symbol IS NOT NULL
), unmatched AS (
    SELECT * FROM per_symbol WHERE symbol NOT IN (SELECT symbol FROM stored)
)
SELECT u.symbol, u.holdings,
       coalesce(list_sort(list(DISTINCT s.symbol) FILTER (WHERE s.symbol IS NOT NULL)), []) AS candidates
FROM unmatched u LEFT JOIN stored s
  ON upper(regexp_replace(s.symbol, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(u.symbol, '^\s+|\s+$', '', 'g'))
GROUP BY u.symbol, u.holdings
