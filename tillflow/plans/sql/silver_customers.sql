-- Silver customers: integer ids, an address required (a blank one stays), full name with X for a
-- missing initial, the last line per id winning.
WITH kept AS (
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
) WHERE rn = 1
