-- Messages per topic, ISO weekday (1 = Monday) and hour of the UTC append time.
SELECT topic, CAST(isodow(timezone('UTC', "timestamp")) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour, count(*) AS messages
FROM topic_log GROUP BY ALL
