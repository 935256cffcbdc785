-- Silver countries: complete data lines with an integer id, trimmed, code upper-cased,
-- the last line (file name, then line number) winning per id.
WITH kept AS (
  SELECT CAST(trim(CountryID) AS INTEGER) AS CountryID, trim(CountryName, ' ') AS CountryName,
         upper(trim(CountryCode, ' ')) AS CountryCode, file_name, line_no
  FROM countries_csv
  WHERE line_no <> 1 AND CountryID IS NOT NULL AND CountryName IS NOT NULL AND CountryCode IS NOT NULL
    AND regexp_matches(CountryID, '^\s*[+-]?[0-9]+\s*$')
    AND TRY_CAST(regexp_replace(CountryID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL
)
SELECT CountryID, CountryName, CountryCode FROM (
  SELECT *, row_number() OVER (PARTITION BY CountryID ORDER BY file_name DESC, line_no DESC) AS rn FROM kept
) WHERE rn = 1
