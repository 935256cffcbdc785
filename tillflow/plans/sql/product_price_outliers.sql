-- Products priced outside the 1.5 x IQR fences of their category (interpolated quartiles).
WITH p AS (SELECT * FROM (WITH latest AS (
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
) WHERE rn = 1) WHERE Price IS NOT NULL AND CategoryID IS NOT NULL),
q AS (SELECT CategoryID, quantile_cont(CAST(Price AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(Price AS DOUBLE), 0.75) AS q3 FROM p GROUP BY 1)
SELECT ProductID, CategoryID, Price, q1, q3,
       CASE WHEN CAST(Price AS DOUBLE) < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS direction
FROM p JOIN q USING (CategoryID)
WHERE CAST(Price AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(Price AS DOUBLE) > q3 + 1.5 * (q3 - q1)
