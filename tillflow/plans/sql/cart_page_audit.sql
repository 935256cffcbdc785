-- Per page url: fetches, failures, unusable 200 bodies, and the latest usable fetch with its cart count.
WITH flagged AS (
  SELECT *, status = 200 AND CASE WHEN coalesce(try(json_valid(body)), false)
                                  THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.carts') = 'ARRAY', false)
                                  ELSE false END AS usable FROM cart_pages
)
SELECT url, count(*) AS fetches, count(*) FILTER (WHERE status <> 200) AS failed,
       count(*) FILTER (WHERE status = 200 AND NOT usable) AS unusable,
       arg_max(page_id, (fetched_at, page_id)) FILTER (WHERE usable) AS used_page_id,
       CAST(json_array_length(arg_max(body, (fetched_at, page_id)) FILTER (WHERE usable), '$.carts') AS INTEGER) AS carts
FROM flagged GROUP BY url
