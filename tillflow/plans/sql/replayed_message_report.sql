-- Groups of byte-identical messages on a topic sent two or more times.
SELECT topic, first_partition, first_offset, first_ts, last_ts, copies FROM (
  SELECT topic, value, count(*) AS copies,
         arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
         arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
         timezone('UTC', min("timestamp")) AS first_ts, timezone('UTC', max("timestamp")) AS last_ts
  FROM topic_log GROUP BY topic, value
) WHERE copies >= 2
