-- Per UTC date: rows with default fills or missing identity.
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS rows,
       count(*) FILTER (WHERE priceUsd = 0) AS zero_price,
       count(*) FILTER (WHERE marketCapUsd = 0) AS zero_market_cap,
       count(*) FILTER (WHERE maxSupply = 0) AS zero_max_supply,
       count(*) FILTER (WHERE vwap24Hr = 0) AS zero_vwap,
       count(*) FILTER (WHERE explorer = 'N/D') AS na_explorer,
       count(*) FILTER (WHERE rank IS NULL) AS null_rank,
       count(*) FILTER (WHERE id IS NULL) AS null_id,
       count(*) FILTER (WHERE symbol IS NULL) AS null_symbol
FROM asset_history
GROUP BY 1
