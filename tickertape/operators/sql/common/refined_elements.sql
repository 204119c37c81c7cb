-- Raw elements refined: typed measures (0 when unparsable), integer rank, filled explorer,
-- whole-second UTC time, and the fixed audit stamp of catalogue runs.
WITH seconds AS (
    SELECT *, CASE WHEN ms >= 0 THEN ms // 1000 ELSE -((-ms) // 1000) END AS snap_s FROM raw_elements
)
SELECT source, "partition", "offset", broker_time, file_name, line_number, bytes, element,
       id,
       CASE WHEN regexp_matches(rank, '^\s*([+-]?\d+)(\.\d*)?\s*$')
            THEN try_cast(regexp_extract(rank, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) END AS rank,
       symbol, name,
       coalesce(try_cast(supply AS DECIMAL(38,5)), CAST(0 AS DECIMAL(38,5))) AS supply,
       coalesce(try_cast(maxSupply AS DECIMAL(38,5)), CAST(0 AS DECIMAL(38,5))) AS maxSupply,
       coalesce(try_cast(marketCapUsd AS DECIMAL(38,5)), CAST(0 AS DECIMAL(38,5))) AS marketCapUsd,
       coalesce(try_cast(volumeUsd24Hr AS DECIMAL(38,5)), CAST(0 AS DECIMAL(38,5))) AS volumeUsd24Hr,
       coalesce(try_cast(priceUsd AS DECIMAL(38,5)), CAST(0 AS DECIMAL(38,5))) AS priceUsd,
       coalesce(try_cast(changePercent24Hr AS DECIMAL(38,5)), CAST(0 AS DECIMAL(38,5))) AS changePercent24Hr,
       coalesce(try_cast(vwap24Hr AS DECIMAL(38,5)), CAST(0 AS DECIMAL(38,5))) AS vwap24Hr,
       coalesce(explorer, 'N/D') AS explorer,
       CASE WHEN snap_s BETWEEN -9223372036854 AND 9223372036854 THEN make_timestamp(snap_s * 1000000) END AS "timestamp",
       'tester@host' AS ingestBy, TIMESTAMP '2024-02-01 00:00:00' AS ingestAt,
       'tester@host' AS refinedBy, TIMESTAMP '2024-02-01 00:00:00' AS refinedAt
FROM seconds
