-- Silver cities: every id kept; the name trimmed and title-cased word by word on spaces;
-- zip codes trimmed text with '' as NULL.
SELECT CityID,
       CASE WHEN CityName IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(trim(CityName, ' '), ' '),
         lambda w: concat(CASE WHEN length(upper(w[1])) = 1 THEN upper(w[1]) ELSE w[1] END, lower(w[2:]))), ' ') END AS CityName,
       NULLIF(trim(Zipcode, ' '), '') AS Zipcode,
       CountryID
FROM city_rows
