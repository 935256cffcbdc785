-- Monthly cohorts and how many of each buy in later months.
WITH ss AS (WITH msg AS (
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
FROM ranked WHERE rn = 1),
sp AS (WITH latest AS (
  SELECT max(regexp_extract(file_name, '^products/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1)) AS d FROM products_csv
), kept AS (
  SELECT (CASE WHEN regexp_matches(ProductID, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(ProductID, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS ProductID,
         (CASE WHEN trim(ProductName, ' ') IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(trim(ProductName, ' '), ' '), lambda w: concat(CASE WHEN length(upper(w[1])) = 1 THEN upper(w[1]) ELSE w[1] END, lower(w[2:]))), ' ') END) AS ProductName,
         CASE WHEN (Price IS NULL OR Price = '') THEN NULL
              WHEN isfinite(TRY_CAST(regexp_replace(Price, '^\s+|\s+$', '', 'g') AS DOUBLE))
              THEN TRY_CAST(round(TRY_CAST(regexp_replace(Price, '^\s+|\s+$', '', 'g') AS DECIMAL(38,12)), 2) AS DECIMAL(12,2)) END AS Price,
         CASE WHEN NOT (CategoryID IS NULL OR CategoryID = '') THEN (CASE WHEN regexp_matches(CategoryID, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(CategoryID, '^\s+|\s+$', '', 'g') AS INTEGER) END) END AS CategoryID,
         Class, CAST((CASE WHEN regexp_matches(ModifyDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]{1,6})?$') THEN coalesce(try_strptime(ModifyDate, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(ModifyDate, '%Y-%m-%d %H:%M:%S')) END) AS TIMESTAMP) AS ModifyDate, Resistant, IsAllergic,
         CASE WHEN NOT (VitalityDays IS NULL OR VitalityDays = '') THEN CAST(trunc(TRY_CAST(regexp_replace(VitalityDays, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS VitalityDays,
         file_name, line_no
  FROM products_csv, latest
  WHERE starts_with(file_name, 'products/' || latest.d || '/') AND line_no <> 1
    AND (regexp_matches(ProductID, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(ProductID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL) AND ((CategoryID IS NULL OR CategoryID = '') OR (regexp_matches(CategoryID, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(CategoryID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL)) AND ((Price IS NULL OR Price = '') OR (regexp_matches(Price, '^\s*[+-]?(nan|inf|infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?)\s*$', 'i') AND TRY_CAST(regexp_replace(Price, '^\s+|\s+$', '', 'g') AS DOUBLE) IS NOT NULL)) AND ((VitalityDays IS NULL OR VitalityDays = '') OR ((regexp_matches(VitalityDays, '^\s*[+-]?(nan|inf|infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?)\s*$', 'i') AND TRY_CAST(regexp_replace(VitalityDays, '^\s+|\s+$', '', 'g') AS DOUBLE) IS NOT NULL) AND isfinite(TRY_CAST(regexp_replace(VitalityDays, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND trunc(TRY_CAST(regexp_replace(VitalityDays, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647))
)
SELECT ProductID, ProductName, Price, CategoryID, Class, ModifyDate, Resistant, IsAllergic, VitalityDays FROM (
  SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY file_name DESC, line_no DESC) AS rn FROM kept
) WHERE rn = 1),
sc AS (SELECT CategoryID, min(name) AS CategoryName FROM (
  SELECT CategoryID, (CASE WHEN trim(CategoryName, ' ') IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(trim(CategoryName, ' '), ' '), lambda w: concat(CASE WHEN length(upper(w[1])) = 1 THEN upper(w[1]) ELSE w[1] END, lower(w[2:]))), ' ') END) AS name FROM category_rows
  WHERE CategoryID IS NOT NULL AND CategoryName IS NOT NULL AND trim(CategoryName, ' ') <> ''
) GROUP BY CategoryID),
se AS (WITH kept AS (
  SELECT (CASE WHEN regexp_matches(EmployeeID, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(EmployeeID, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS EmployeeID,
         (CASE WHEN concat_ws(' ', FirstName, MiddleInitial, LastName) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(concat_ws(' ', FirstName, MiddleInitial, LastName), ' '), lambda w: concat(CASE WHEN length(upper(w[1])) = 1 THEN upper(w[1]) ELSE w[1] END, lower(w[2:]))), ' ') END) AS FullName,
         coalesce((CASE WHEN regexp_matches(BirthDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(BirthDate, '%Y-%m-%d') AS DATE) END), CAST((CASE WHEN regexp_matches(BirthDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]{1,6})?$') THEN coalesce(try_strptime(BirthDate, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(BirthDate, '%Y-%m-%d %H:%M:%S')) END) AS DATE)) AS BirthDate, Gender,
         CASE WHEN NOT (CityID IS NULL OR CityID = '') THEN (CASE WHEN regexp_matches(CityID, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(CityID, '^\s+|\s+$', '', 'g') AS INTEGER) END) END AS CityID,
         coalesce((CASE WHEN regexp_matches(HireDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(HireDate, '%Y-%m-%d') AS DATE) END), CAST((CASE WHEN regexp_matches(HireDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]{1,6})?$') THEN coalesce(try_strptime(HireDate, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(HireDate, '%Y-%m-%d %H:%M:%S')) END) AS DATE)) AS HireDate, file_name, line_no
  FROM employees_csv WHERE line_no <> 1 AND (regexp_matches(EmployeeID, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(EmployeeID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL) AND ((CityID IS NULL OR CityID = '') OR (regexp_matches(CityID, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(CityID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL))
)
SELECT EmployeeID, FullName, BirthDate, Gender, CityID, HireDate FROM (
  SELECT *, row_number() OVER (PARTITION BY EmployeeID ORDER BY file_name DESC, line_no DESC) AS rn FROM kept
) WHERE rn = 1),
scu AS (WITH kept AS (
  SELECT CAST(regexp_replace(CustomerID, '^\s+|\s+$', '', 'g') AS INTEGER) AS CustomerID,
         concat_ws(' ', FirstName, coalesce(MiddleInitial, 'X'), LastName) AS FullName,
         CASE WHEN regexp_matches(CityID, '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(regexp_replace(CityID, '^\s+|\s+$', '', 'g') AS INTEGER) END AS CityID,
         Address, file_name, line_no
  FROM customers_csv
  WHERE line_no <> 1 AND regexp_matches(CustomerID, '^\s*[+-]?[0-9]+\s*$')
    AND TRY_CAST(regexp_replace(CustomerID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL
    AND Address IS NOT NULL AND Address <> ''
)
SELECT CustomerID, FullName, CityID, Address FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY file_name DESC, line_no DESC) AS rn FROM kept
) WHERE rn = 1),
sci AS (SELECT CityID,
       CASE WHEN CityName IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(trim(CityName, ' '), ' '),
         lambda w: concat(CASE WHEN length(upper(w[1])) = 1 THEN upper(w[1]) ELSE w[1] END, lower(w[2:]))), ' ') END AS CityName,
       NULLIF(trim(Zipcode, ' '), '') AS Zipcode,
       CountryID
FROM city_rows),
sco AS (WITH kept AS (
  SELECT CAST(trim(CountryID) AS INTEGER) AS CountryID, trim(CountryName, ' ') AS CountryName,
         upper(trim(CountryCode, ' ')) AS CountryCode, file_name, line_no
  FROM countries_csv
  WHERE line_no <> 1 AND CountryID IS NOT NULL AND CountryName IS NOT NULL AND CountryCode IS NOT NULL
    AND regexp_matches(CountryID, '^\s*[+-]?[0-9]+\s*$')
    AND TRY_CAST(regexp_replace(CountryID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL
)
SELECT CountryID, CountryName, CountryCode FROM (
  SELECT *, row_number() OVER (PARTITION BY CountryID ORDER BY file_name DESC, line_no DESC) AS rn FROM kept
) WHERE rn = 1),
e AS (
  SELECT ss.SalesID, ss.SalesDate, ss.Quantity, TRY_CAST(ss.Discount AS DECIMAL(6,4)) AS Discount, sp.Price,
         CASE WHEN ss.Quantity IS NOT NULL AND sp.Price IS NOT NULL THEN
           CAST(CAST(ss.Quantity AS DECIMAL(10,0)) * sp.Price * (1 - coalesce(TRY_CAST(ss.Discount AS DECIMAL(6,4)), 0)) AS DECIMAL(38,6)) END AS Revenue,
         ss.ProductID, sp.ProductName, sp.CategoryID, sc.CategoryName, ss.SalesPersonID, se.FullName AS EmployeeName,
         ss.CustomerID, scu.FullName AS CustomerName, scu.CityID, sci.CityName, CAST(sci.CountryID AS BIGINT) AS CountryID,
         sco.CountryName
  FROM ss
  LEFT JOIN sp ON ss.ProductID = sp.ProductID
  LEFT JOIN sc ON CAST(sp.CategoryID AS BIGINT) = sc.CategoryID
  LEFT JOIN se ON ss.SalesPersonID = se.EmployeeID
  LEFT JOIN scu ON ss.CustomerID = scu.CustomerID
  LEFT JOIN sci ON CAST(scu.CityID AS BIGINT) = sci.CityID
  LEFT JOIN sco ON sci.CountryID = CAST(sco.CountryID AS BIGINT)
)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since, s.cohort_size, count(*) AS active_customers, count(*) / s.cohort_size AS retention FROM (SELECT DISTINCT CustomerID, CAST(date_trunc('month', SalesDate) AS DATE) AS month FROM e WHERE CustomerID IS NOT NULL AND SalesDate IS NOT NULL) a JOIN (SELECT CustomerID, min(CAST(date_trunc('month', SalesDate) AS DATE)) AS cohort_month FROM e WHERE CustomerID IS NOT NULL AND SalesDate IS NOT NULL GROUP BY 1) c USING (CustomerID) JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (SELECT CustomerID, min(CAST(date_trunc('month', SalesDate) AS DATE)) AS cohort_month FROM e WHERE CustomerID IS NOT NULL AND SalesDate IS NOT NULL GROUP BY 1) GROUP BY 1) s USING (cohort_month) GROUP BY 1, 2, 3
