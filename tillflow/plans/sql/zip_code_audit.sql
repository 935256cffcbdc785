-- Zip code classes of the city source, first matching class wins.
SELECT CASE
         WHEN Zipcode IS NULL THEN 'null'
         WHEN trim(Zipcode, ' ') = '' THEN 'blank'
         WHEN Zipcode <> trim(Zipcode, ' ') THEN 'padded'
         WHEN regexp_matches(Zipcode, '^0[0-9]{4}$') THEN 'leading_zero'
         WHEN regexp_matches(Zipcode, '^[0-9]{5}$') THEN 'zip5'
         WHEN regexp_matches(Zipcode, '^[0-9]{5}-[0-9]{4}$') THEN 'zip4'
         ELSE 'other' END AS zip_class,
       count(*) AS cities
FROM city_rows GROUP BY 1
