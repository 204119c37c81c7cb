-- Messages delivered more than an hour after the snapshot they carry.
WITH decoded AS (
    SELECT "partition", "offset", "timestamp" AS broker_time, try(decode(value)) AS text FROM feed_messages
), envelope AS (
    SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) AND json_type(text) = 'OBJECT'
                        AND json_type(text, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                   THEN try_cast(json_extract(text, '$.timestamp') AS BIGINT) END AS ms
    FROM decoded
), timed AS (
    SELECT *, CASE WHEN ms >= 0 THEN ms // 1000 ELSE -((-ms) // 1000) END AS snap_s FROM envelope WHERE ms IS NOT NULL
), lagged AS (
    SELECT *, epoch_us(broker_time) - snap_s * 1000000 AS lag_us FROM timed
)
SELECT "partition", "offset", make_timestamp(snap_s * 1000000) AS snapshot_time, timezone('UTC', broker_time) AS broker_time,
       CASE WHEN lag_us >= 0 THEN lag_us // 1000000 ELSE -((-lag_us) // 1000000) END AS lag_seconds
FROM lagged
WHERE (CASE WHEN lag_us >= 0 THEN lag_us // 1000000 ELSE -((-lag_us) // 1000000) END) > 3600
