-- Message values sent more than once, with their first and last position.
SELECT min(struct_pack(p := "partition", o := "offset")).p AS "partition",
       min(struct_pack(p := "partition", o := "offset")).o AS "offset",
       count(*) AS copies,
       max(struct_pack(p := "partition", o := "offset")).p AS last_partition,
       max(struct_pack(p := "partition", o := "offset")).o AS last_offset
FROM feed_messages
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) > 1
