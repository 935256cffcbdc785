-- Headcount, mean age and mean tenure in years per city (as of 2025-01-01).
WITH e AS (WITH kept AS (
  SELECT (CASE WHEN regexp_matches(EmployeeID, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(EmployeeID, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS EmployeeID,
         (CASE WHEN concat_ws(' ', FirstName, MiddleInitial, LastName) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(concat_ws(' ', FirstName, MiddleInitial, LastName), ' '), lambda w: concat(CASE WHEN length(upper(w[1])) = 1 THEN upper(w[1]) ELSE w[1] END, lower(w[2:]))), ' ') END) AS FullName,
         coalesce((CASE WHEN regexp_matches(BirthDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(BirthDate, '%Y-%m-%d') AS DATE) END), CAST((CASE WHEN regexp_matches(BirthDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]{1,6})?$') THEN coalesce(try_strptime(BirthDate, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(BirthDate, '%Y-%m-%d %H:%M:%S')) END) AS DATE)) AS BirthDate, Gender,
         CASE WHEN NOT (CityID IS NULL OR CityID = '') THEN (CASE WHEN regexp_matches(CityID, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(CityID, '^\s+|\s+$', '', 'g') AS INTEGER) END) END AS CityID,
         coalesce((CASE WHEN regexp_matches(HireDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(HireDate, '%Y-%m-%d') AS DATE) END), CAST((CASE WHEN regexp_matches(HireDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]{1,6})?$') THEN coalesce(try_strptime(HireDate, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(HireDate, '%Y-%m-%d %H:%M:%S')) END) AS DATE)) AS HireDate, file_name, line_no
  FROM employees_csv WHERE line_no <> 1 AND (regexp_matches(EmployeeID, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(EmployeeID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL) AND ((CityID IS NULL OR CityID = '') OR (regexp_matches(CityID, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(CityID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL))
)
SELECT EmployeeID, FullName, BirthDate, Gender, CityID, HireDate FROM (
  SELECT *, row_number() OVER (PARTITION BY EmployeeID ORDER BY file_name DESC, line_no DESC) AS rn FROM kept
) WHERE rn = 1), ci AS (SELECT CityID,
       CASE WHEN CityName IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(trim(CityName, ' '), ' '),
         lambda w: concat(CASE WHEN length(upper(w[1])) = 1 THEN upper(w[1]) ELSE w[1] END, lower(w[2:]))), ' ') END AS CityName,
       NULLIF(trim(Zipcode, ' '), '') AS Zipcode,
       CountryID
FROM city_rows)
SELECT ci.CityID, max(ci.CityName) AS CityName, count(*) AS employees,
       avg(datediff('day', e.BirthDate, DATE '2025-01-01') / 365.25) AS avg_age_years,
       avg(datediff('day', e.HireDate, DATE '2025-01-01') / 365.25) AS avg_tenure_years
FROM e LEFT JOIN ci ON CAST(e.CityID AS BIGINT) = ci.CityID GROUP BY ci.CityID
