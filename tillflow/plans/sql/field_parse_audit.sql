-- Per topic and typed field: absent, empty, unparsable and parsed counts over decodable messages.
SELECT 'employees-topic' AS topic, 'EmployeeID' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'EmployeeID') THEN 'absent' WHEN json_extract_string(txt, '$.EmployeeID') IS NULL OR json_extract_string(txt, '$.EmployeeID') = '' THEN 'empty' WHEN NOT coalesce((regexp_matches(json_extract_string(txt, '$.EmployeeID'), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(json_extract_string(txt, '$.EmployeeID'), '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL), false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'employees-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'employees-topic' AS topic, 'CityID' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'CityID') THEN 'absent' WHEN json_extract_string(txt, '$.CityID') IS NULL OR json_extract_string(txt, '$.CityID') = '' THEN 'empty' WHEN NOT coalesce((regexp_matches(json_extract_string(txt, '$.CityID'), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(json_extract_string(txt, '$.CityID'), '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL), false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'employees-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'employees-topic' AS topic, 'BirthDate' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'BirthDate') THEN 'absent' WHEN json_extract_string(txt, '$.BirthDate') IS NULL OR json_extract_string(txt, '$.BirthDate') = '' THEN 'empty' WHEN NOT coalesce((CASE WHEN regexp_matches(json_extract_string(txt, '$.BirthDate'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(json_extract_string(txt, '$.BirthDate'), '%Y-%m-%d') AS DATE) END) IS NOT NULL, false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'employees-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'employees-topic' AS topic, 'HireDate' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'HireDate') THEN 'absent' WHEN json_extract_string(txt, '$.HireDate') IS NULL OR json_extract_string(txt, '$.HireDate') = '' THEN 'empty' WHEN NOT coalesce((CASE WHEN regexp_matches(json_extract_string(txt, '$.HireDate'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(json_extract_string(txt, '$.HireDate'), '%Y-%m-%d') AS DATE) END) IS NOT NULL, false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'employees-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'products-topic' AS topic, 'ProductID' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'ProductID') THEN 'absent' WHEN json_extract_string(txt, '$.ProductID') IS NULL OR json_extract_string(txt, '$.ProductID') = '' THEN 'empty' WHEN NOT coalesce((regexp_matches(json_extract_string(txt, '$.ProductID'), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(json_extract_string(txt, '$.ProductID'), '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL), false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'products-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'products-topic' AS topic, 'Price' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'Price') THEN 'absent' WHEN json_extract_string(txt, '$.Price') IS NULL OR json_extract_string(txt, '$.Price') = '' THEN 'empty' WHEN NOT coalesce((regexp_matches(json_extract_string(txt, '$.Price'), '^\s*[+-]?(nan|inf|infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?)\s*$', 'i') AND TRY_CAST(regexp_replace(json_extract_string(txt, '$.Price'), '^\s+|\s+$', '', 'g') AS DOUBLE) IS NOT NULL), false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'products-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'products-topic' AS topic, 'CategoryID' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'CategoryID') THEN 'absent' WHEN json_extract_string(txt, '$.CategoryID') IS NULL OR json_extract_string(txt, '$.CategoryID') = '' THEN 'empty' WHEN NOT coalesce((regexp_matches(json_extract_string(txt, '$.CategoryID'), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(json_extract_string(txt, '$.CategoryID'), '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL), false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'products-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'products-topic' AS topic, 'ModifyDate' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'ModifyDate') THEN 'absent' WHEN json_extract_string(txt, '$.ModifyDate') IS NULL OR json_extract_string(txt, '$.ModifyDate') = '' THEN 'empty' WHEN NOT coalesce((CASE WHEN regexp_matches(json_extract_string(txt, '$.ModifyDate'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]{1,6})?$') THEN coalesce(try_strptime(json_extract_string(txt, '$.ModifyDate'), '%Y-%m-%d %H:%M:%S.%f'), try_strptime(json_extract_string(txt, '$.ModifyDate'), '%Y-%m-%d %H:%M:%S')) END) IS NOT NULL, false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'products-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'products-topic' AS topic, 'VitalityDays' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'VitalityDays') THEN 'absent' WHEN json_extract_string(txt, '$.VitalityDays') IS NULL OR json_extract_string(txt, '$.VitalityDays') = '' THEN 'empty' WHEN NOT coalesce(((regexp_matches(json_extract_string(txt, '$.VitalityDays'), '^\s*[+-]?(nan|inf|infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?)\s*$', 'i') AND TRY_CAST(regexp_replace(json_extract_string(txt, '$.VitalityDays'), '^\s+|\s+$', '', 'g') AS DOUBLE) IS NOT NULL) AND isfinite(TRY_CAST(regexp_replace(json_extract_string(txt, '$.VitalityDays'), '^\s+|\s+$', '', 'g') AS DOUBLE)) AND trunc(TRY_CAST(regexp_replace(json_extract_string(txt, '$.VitalityDays'), '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647), false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'products-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'sales-topic' AS topic, 'SalesID' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'SalesID') THEN 'absent' WHEN json_extract_string(txt, '$.SalesID') IS NULL OR json_extract_string(txt, '$.SalesID') = '' THEN 'empty' WHEN NOT coalesce((regexp_matches(json_extract_string(txt, '$.SalesID'), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(json_extract_string(txt, '$.SalesID'), '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL), false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'sales-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'sales-topic' AS topic, 'SalesPersonID' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'SalesPersonID') THEN 'absent' WHEN json_extract_string(txt, '$.SalesPersonID') IS NULL OR json_extract_string(txt, '$.SalesPersonID') = '' THEN 'empty' WHEN NOT coalesce((regexp_matches(json_extract_string(txt, '$.SalesPersonID'), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(json_extract_string(txt, '$.SalesPersonID'), '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL), false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'sales-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'sales-topic' AS topic, 'CustomerID' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'CustomerID') THEN 'absent' WHEN json_extract_string(txt, '$.CustomerID') IS NULL OR json_extract_string(txt, '$.CustomerID') = '' THEN 'empty' WHEN NOT coalesce((regexp_matches(json_extract_string(txt, '$.CustomerID'), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(json_extract_string(txt, '$.CustomerID'), '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL), false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'sales-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'sales-topic' AS topic, 'ProductID' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'ProductID') THEN 'absent' WHEN json_extract_string(txt, '$.ProductID') IS NULL OR json_extract_string(txt, '$.ProductID') = '' THEN 'empty' WHEN NOT coalesce((regexp_matches(json_extract_string(txt, '$.ProductID'), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(json_extract_string(txt, '$.ProductID'), '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL), false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'sales-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'sales-topic' AS topic, 'Quantity' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'Quantity') THEN 'absent' WHEN json_extract_string(txt, '$.Quantity') IS NULL OR json_extract_string(txt, '$.Quantity') = '' THEN 'empty' WHEN NOT coalesce((regexp_matches(json_extract_string(txt, '$.Quantity'), '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(regexp_replace(json_extract_string(txt, '$.Quantity'), '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL), false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'sales-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'sales-topic' AS topic, 'Discount' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'Discount') THEN 'absent' WHEN json_extract_string(txt, '$.Discount') IS NULL OR json_extract_string(txt, '$.Discount') = '' THEN 'empty' WHEN NOT coalesce((regexp_matches(json_extract_string(txt, '$.Discount'), '^\s*[+-]?(nan|inf|infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?)\s*$', 'i') AND TRY_CAST(regexp_replace(json_extract_string(txt, '$.Discount'), '^\s+|\s+$', '', 'g') AS DOUBLE) IS NOT NULL), false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'sales-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'sales-topic' AS topic, 'TotalPrice' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'TotalPrice') THEN 'absent' WHEN json_extract_string(txt, '$.TotalPrice') IS NULL OR json_extract_string(txt, '$.TotalPrice') = '' THEN 'empty' WHEN NOT coalesce((regexp_matches(json_extract_string(txt, '$.TotalPrice'), '^\s*[+-]?(nan|inf|infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?)\s*$', 'i') AND TRY_CAST(regexp_replace(json_extract_string(txt, '$.TotalPrice'), '^\s+|\s+$', '', 'g') AS DOUBLE) IS NOT NULL), false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'sales-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
UNION ALL
SELECT 'sales-topic' AS topic, 'SalesDate' AS field,
       count(*) FILTER (WHERE c = 'absent') AS absent, count(*) FILTER (WHERE c = 'empty') AS empty,
       count(*) FILTER (WHERE c = 'unparsable') AS unparsable, count(*) FILTER (WHERE c = 'parsed') AS parsed
FROM (SELECT CASE WHEN NOT list_contains(json_keys(txt), 'SalesDate') THEN 'absent' WHEN json_extract_string(txt, '$.SalesDate') IS NULL OR json_extract_string(txt, '$.SalesDate') = '' THEN 'empty' WHEN NOT coalesce((CASE WHEN regexp_matches(json_extract_string(txt, '$.SalesDate'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(json_extract_string(txt, '$.SalesDate'), '%Y-%m-%d') AS DATE) END) IS NOT NULL, false) THEN 'unparsable' ELSE 'parsed' END AS c FROM (SELECT try(decode(value)) AS txt FROM topic_log WHERE topic = 'sales-topic')
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
