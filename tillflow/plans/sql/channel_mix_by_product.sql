-- Units per product by channel and the cart share.
WITH r AS (WITH s AS (WITH msg AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS txt FROM topic_log WHERE topic = 'sales-topic'
), obj AS (
  SELECT * FROM msg WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), f AS (
  SELECT "partition", "offset", "timestamp",
    json_extract_string(txt, '$.SalesID') AS SalesID,
    json_extract_string(txt, '$.SalesPersonID') AS SalesPersonID,
    json_extract_string(txt, '$.CustomerID') AS CustomerID,
    json_extract_string(txt, '$.ProductID') AS ProductID,
    json_extract_string(txt, '$.Quantity') AS Quantity,
    json_extract_string(txt, '$.Discount') AS Discount,
    json_extract_string(txt, '$.TotalPrice') AS TotalPrice,
    json_extract_string(txt, '$.SalesDate') AS SalesDate,
    json_extract_string(txt, '$.TransactionNumber') AS TransactionNumber
  FROM obj
),
stream AS (
  SELECT (CASE WHEN regexp_matches(SalesID, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(SalesID, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS SalesID, (CASE WHEN regexp_matches(SalesPersonID, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(SalesPersonID, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS SalesPersonID, (CASE WHEN regexp_matches(CustomerID, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(CustomerID, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS CustomerID, (CASE WHEN regexp_matches(ProductID, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(ProductID, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS ProductID, (CASE WHEN regexp_matches(Quantity, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(Quantity, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS Quantity, (CASE WHEN NOT (Discount IS NULL OR Discount = '') THEN TRY_CAST(regexp_replace(Discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS Discount, (CASE WHEN NOT (TotalPrice IS NULL OR TotalPrice = '') THEN TRY_CAST(regexp_replace(TotalPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS TotalPrice, coalesce((CASE WHEN regexp_matches(SalesDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(SalesDate, '%Y-%m-%d') AS DATE) END), CAST((CASE WHEN regexp_matches(SalesDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]{1,6})?$') THEN coalesce(try_strptime(SalesDate, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(SalesDate, '%Y-%m-%d %H:%M:%S')) END) AS DATE)) AS SalesDate, TransactionNumber, 'stream' AS source, 0 AS r, "timestamp" AS ts, "partition" AS p, "offset" AS o,
         CAST(NULL AS VARCHAR) AS fn, CAST(NULL AS BIGINT) AS ln
  FROM f WHERE (regexp_matches(SalesID, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(SalesID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL) AND ((SalesPersonID IS NULL OR SalesPersonID = '') OR (regexp_matches(SalesPersonID, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(SalesPersonID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL)) AND ((CustomerID IS NULL OR CustomerID = '') OR (regexp_matches(CustomerID, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(CustomerID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL)) AND ((ProductID IS NULL OR ProductID = '') OR (regexp_matches(ProductID, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(ProductID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL)) AND ((Quantity IS NULL OR Quantity = '') OR (regexp_matches(Quantity, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(Quantity, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL)) AND ((Discount IS NULL OR Discount = '') OR (regexp_matches(Discount, '^\s*[+-]?(nan|inf|infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?)\s*$', 'i') AND TRY_CAST(regexp_replace(Discount, '^\s+|\s+$', '', 'g') AS DOUBLE) IS NOT NULL)) AND ((TotalPrice IS NULL OR TotalPrice = '') OR (regexp_matches(TotalPrice, '^\s*[+-]?(nan|inf|infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?)\s*$', 'i') AND TRY_CAST(regexp_replace(TotalPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) IS NOT NULL))
), batch AS (
  SELECT (CASE WHEN regexp_matches(SalesID, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(SalesID, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS SalesID, (CASE WHEN regexp_matches(SalesPersonID, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(SalesPersonID, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS SalesPersonID, (CASE WHEN regexp_matches(CustomerID, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(CustomerID, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS CustomerID, (CASE WHEN regexp_matches(ProductID, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(ProductID, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS ProductID, (CASE WHEN regexp_matches(Quantity, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(Quantity, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS Quantity, (CASE WHEN NOT (Discount IS NULL OR Discount = '') THEN TRY_CAST(regexp_replace(Discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS Discount, (CASE WHEN NOT (TotalPrice IS NULL OR TotalPrice = '') THEN TRY_CAST(regexp_replace(TotalPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS TotalPrice, coalesce((CASE WHEN regexp_matches(SalesDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(SalesDate, '%Y-%m-%d') AS DATE) END), CAST((CASE WHEN regexp_matches(SalesDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]{1,6})?$') THEN coalesce(try_strptime(SalesDate, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(SalesDate, '%Y-%m-%d %H:%M:%S')) END) AS DATE)) AS SalesDate, TransactionNumber, 'batch' AS source, 1 AS r, CAST(NULL AS TIMESTAMPTZ) AS ts, CAST(NULL AS INTEGER) AS p,
         CAST(NULL AS BIGINT) AS o, file_name AS fn, line_no AS ln
  FROM sales_csv WHERE regexp_matches(file_name, '^sales/[^/]*\.csv$') AND line_no <> 1 AND (regexp_matches(SalesID, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(SalesID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL) AND ((SalesPersonID IS NULL OR SalesPersonID = '') OR (regexp_matches(SalesPersonID, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(SalesPersonID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL)) AND ((CustomerID IS NULL OR CustomerID = '') OR (regexp_matches(CustomerID, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(CustomerID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL)) AND ((ProductID IS NULL OR ProductID = '') OR (regexp_matches(ProductID, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(ProductID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL)) AND ((Quantity IS NULL OR Quantity = '') OR (regexp_matches(Quantity, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(Quantity, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL)) AND ((Discount IS NULL OR Discount = '') OR (regexp_matches(Discount, '^\s*[+-]?(nan|inf|infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?)\s*$', 'i') AND TRY_CAST(regexp_replace(Discount, '^\s+|\s+$', '', 'g') AS DOUBLE) IS NOT NULL)) AND ((TotalPrice IS NULL OR TotalPrice = '') OR (regexp_matches(TotalPrice, '^\s*[+-]?(nan|inf|infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?)\s*$', 'i') AND TRY_CAST(regexp_replace(TotalPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) IS NOT NULL))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY SalesID ORDER BY r, ts, p, o, fn, ln) AS rn
  FROM (SELECT * FROM stream UNION ALL SELECT * FROM batch)
)
SELECT SalesID, SalesPersonID, CustomerID, ProductID, Quantity, Discount, TotalPrice, SalesDate, TransactionNumber, source
FROM ranked WHERE rn = 1), c AS (WITH usable AS (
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
FROM items)
SELECT source, SalesID, 1 AS line, SalesPersonID, CustomerID, ProductID, Quantity, TRY_CAST(Discount AS DECIMAL(6,4)) AS Discount,
       SalesDate, TransactionNumber FROM s
UNION ALL
SELECT 'cart', SalesID, line, SalesPersonID, CAST(NULL AS INTEGER), ProductID, Quantity, TRY_CAST(Discount AS DECIMAL(6,4)),
       CAST(SalesDate AS DATE), TransactionNumber FROM c)
SELECT ProductID, su AS stream_units, bu AS batch_units, cu AS cart_units,
       CASE WHEN su + bu + cu <> 0 THEN cu / (su + bu + cu) END AS cart_share FROM (
  SELECT ProductID,
         CAST(coalesce(sum(Quantity) FILTER (WHERE source = 'stream'), 0) AS BIGINT) AS su,
         CAST(coalesce(sum(Quantity) FILTER (WHERE source = 'batch'), 0) AS BIGINT) AS bu,
         CAST(coalesce(sum(Quantity) FILTER (WHERE source = 'cart'), 0) AS BIGINT) AS cu
  FROM r WHERE ProductID IS NOT NULL GROUP BY 1)
