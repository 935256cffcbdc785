-- Sale messages that decode to an object and carry a valid date, arriving more than one day later.
WITH msg AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS txt FROM topic_log WHERE topic = 'sales-topic'
), obj AS (
  SELECT * FROM msg WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), f AS (
  SELECT "partition", "offset", "timestamp",
    json_extract_string(txt, '$.SalesID') AS SalesID,
    json_extract_string(txt, '$.SalesDate') AS SalesDate
  FROM obj
)
SELECT "partition", "offset", SalesID AS sales_id, sd AS sales_date, timezone('UTC', "timestamp") AS arrived,
       CAST(datediff('day', sd, CAST(timezone('UTC', "timestamp") AS DATE)) AS INTEGER) AS lag_days
FROM (SELECT *, (CASE WHEN regexp_matches(SalesDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(SalesDate, '%Y-%m-%d') AS DATE) END) AS sd FROM f)
WHERE sd IS NOT NULL AND datediff('day', sd, CAST(timezone('UTC', "timestamp") AS DATE)) > 1
