-- Symbols shared by several ids or differing from another only by case.
WITH per_symbol AS (
    SELECT symbol, count(DISTINCT id) AS ids FROM asset_history WHERE symbol IS NOT NULL GROUP BY symbol
), variants AS (
    SELECT symbol, ids, count(*) OVER (PARTITION BY upper(symbol)) AS case_variants FROM per_symbol
)
SELECT symbol, ids, case_variants FROM variants WHERE ids > 1 OR case_variants > 1
