-- Silver categories: complete rows, names trimmed and title-cased, the smallest name per id.
SELECT CategoryID, min(name) AS CategoryName FROM (
  SELECT CategoryID, (CASE WHEN trim(CategoryName, ' ') IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(trim(CategoryName, ' '), ' '), lambda w: concat(CASE WHEN length(upper(w[1])) = 1 THEN upper(w[1]) ELSE w[1] END, lower(w[2:]))), ' ') END) AS name FROM category_rows
  WHERE CategoryID IS NOT NULL AND CategoryName IS NOT NULL AND trim(CategoryName, ' ') <> ''
) GROUP BY CategoryID
