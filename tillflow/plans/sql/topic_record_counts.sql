-- Messages per topic, every message counted.
SELECT topic, count(*) AS records FROM topic_log GROUP BY topic
