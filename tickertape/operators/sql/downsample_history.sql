-- The last week whole, the two weeks before by hour, older days by day.
WITH once AS (
    SELECT *, timezone('UTC', "timestamp") AS seen FROM asset_history WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY _id DESC) = 1
), aged AS (
    SELECT *, date_diff('day', CAST(seen AS DATE), (SELECT CAST(max(seen) AS DATE) FROM once)) AS age FROM once
), placed AS (
    SELECT *, CASE WHEN age < 7 THEN 'snapshot' WHEN age < 21 THEN 'hour' ELSE 'day' END AS resolution,
           CASE WHEN age < 7 THEN seen WHEN age < 21 THEN date_trunc('hour', seen) ELSE date_trunc('day', seen) END AS period_start
    FROM aged
)
SELECT id, period_start, resolution, count(*) AS snapshots,
       arg_min(priceUsd, seen) FILTER (priceUsd > 0) AS open_usd, arg_max(priceUsd, seen) FILTER (priceUsd > 0) AS close_usd,
       min(priceUsd) FILTER (priceUsd > 0) AS low_usd, max(priceUsd) FILTER (priceUsd > 0) AS high_usd,
       arg_max_null(symbol, seen) AS symbol, arg_max_null(name, seen) AS name, arg_max_null("rank", seen) AS "rank",
       arg_max_null(supply, seen) AS supply, arg_max_null(marketCapUsd, seen) AS marketCapUsd, arg_max_null(volumeUsd24Hr, seen) AS volumeUsd24Hr
FROM placed GROUP BY id, period_start, resolution
