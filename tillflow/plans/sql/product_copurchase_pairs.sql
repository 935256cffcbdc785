-- Product pairs bought together in at least five carts, with support, confidence and lift.
WITH lines AS (WITH usable AS (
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
),
items AS (SELECT carts.*, unnest(range(1, len(products) + 1)) AS line FROM carts)
SELECT id AS SalesID, CAST(line AS INTEGER) AS line, userId AS SalesPersonID,
       TRY_CAST(json_extract(products[line], '$.id') AS INTEGER) AS ProductID,
       TRY_CAST(json_extract(products[line], '$.quantity') AS INTEGER) AS Quantity,
       coalesce(TRY_CAST(json_extract(products[line], '$.discountPercentage') AS DOUBLE), 0.0) / 100.0 AS Discount,
       make_timestamp(ts * 1000) AS SalesDate,
       CASE WHEN has_tn THEN tn ELSE printf('TXN%05d', id) END AS TransactionNumber
FROM items),
baskets AS (SELECT DISTINCT SalesID, ProductID FROM lines WHERE ProductID IS NOT NULL),
n AS (SELECT count(DISTINCT SalesID) AS N FROM baskets),
cnt AS (SELECT ProductID, count(*) AS c FROM baskets GROUP BY 1),
pc AS (SELECT a.ProductID AS product_a, b.ProductID AS product_b, count(*) AS carts FROM baskets a JOIN baskets b
       ON a.SalesID = b.SalesID AND a.ProductID < b.ProductID GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT product_a, product_b, carts, carts / N AS support, carts / ca.c AS confidence_ab, carts / cb.c AS confidence_ba,
       carts * N / (ca.c * cb.c) AS lift
FROM pc, n, cnt ca, cnt cb WHERE ca.ProductID = product_a AND cb.ProductID = product_b
