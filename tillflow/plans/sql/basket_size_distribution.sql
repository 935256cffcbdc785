-- Carts by number of product lines, with the mean total quantity.
WITH usable AS (
  SELECT page_id, url, fetched_at, body FROM cart_pages
  WHERE status = 200 AND CASE WHEN coalesce(try(json_valid(body)), false)
                              THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.carts') = 'ARRAY', false)
                              ELSE false END
), used AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM usable) WHERE rn = 1
), cart_json AS (
  SELECT url, page_id, unnest(json_extract(body, '$.carts[*]')) AS c FROM used
), carts AS (
  SELECT url, page_id, TRY_CAST(json_extract(c, '$.id') AS INTEGER) AS id, TRY_CAST(json_extract(c, '$.userId') AS INTEGER) AS userId,
         TRY_CAST(json_extract(c, '$.timestamp') AS BIGINT) AS ts, json_extract_string(c, '$.transactionNumber') AS tn,
         list_contains(json_keys(c), 'transactionNumber') AS has_tn, json_extract(c, '$.products[*]') AS products
  FROM cart_json WHERE json_type(c, '$.id') IS NOT NULL AND json_type(c, '$.id') <> 'NULL'
)
SELECT CAST(coalesce(len(products), 0) AS INTEGER) AS items, count(*) AS carts,
       avg(CAST(coalesce(list_sum(list_transform(products, lambda p: coalesce(TRY_CAST(json_extract(p, '$.quantity') AS BIGINT), 0))), 0) AS DOUBLE)) AS avg_units
FROM carts GROUP BY 1
