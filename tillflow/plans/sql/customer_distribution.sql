-- Customers per (country, city), with shares of the country and of all customers.
WITH cu AS (WITH kept AS (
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
) WHERE rn = 1), ci AS (SELECT CityID,
       CASE WHEN CityName IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(trim(CityName, ' '), ' '),
         lambda w: concat(CASE WHEN length(upper(w[1])) = 1 THEN upper(w[1]) ELSE w[1] END, lower(w[2:]))), ' ') END AS CityName,
       NULLIF(trim(Zipcode, ' '), '') AS Zipcode,
       CountryID
FROM city_rows), co AS (WITH kept AS (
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
placed AS (
  SELECT CAST(co.CountryID AS BIGINT) AS CountryID, co.CountryName, ci.CityID, ci.CityName
  FROM cu LEFT JOIN ci ON CAST(cu.CityID AS BIGINT) = ci.CityID LEFT JOIN co ON ci.CountryID = co.CountryID
), counts AS (
  SELECT CountryID, CityID, max(CountryName) AS CountryName, max(CityName) AS CityName, count(*) AS customers FROM placed GROUP BY 1, 2
)
SELECT CountryID, CountryName, CityID, CityName, customers,
       customers / sum(customers) OVER (PARTITION BY CountryID) AS share_of_country,
       customers / sum(customers) OVER () AS share_of_total
FROM counts
