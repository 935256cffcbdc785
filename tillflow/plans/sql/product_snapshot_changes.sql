-- Keys inserted, updated or deleted between the two product snapshots.
WITH o AS (SELECT k, ProductName, Price, CategoryID, Class, ModifyDate, Resistant, IsAllergic, VitalityDays FROM (SELECT trim(ProductID, ' ') AS k, *, row_number() OVER (PARTITION BY trim(ProductID, ' ') ORDER BY file_name DESC, line_no DESC) AS rn FROM products_csv WHERE starts_with(file_name, 'products/2024-06-30/') AND line_no <> 1 AND ProductID IS NOT NULL) WHERE rn = 1), n AS (SELECT k, ProductName, Price, CategoryID, Class, ModifyDate, Resistant, IsAllergic, VitalityDays FROM (SELECT trim(ProductID, ' ') AS k, *, row_number() OVER (PARTITION BY trim(ProductID, ' ') ORDER BY file_name DESC, line_no DESC) AS rn FROM products_csv WHERE starts_with(file_name, 'products/2024-07-01/') AND line_no <> 1 AND ProductID IS NOT NULL) WHERE rn = 1)
SELECT coalesce(o.k, n.k) AS ProductID,
       CASE WHEN o.k IS NULL THEN 'insert' WHEN n.k IS NULL THEN 'delete' ELSE 'update' END AS change
FROM o FULL OUTER JOIN n ON o.k = n.k
WHERE o.k IS NULL OR n.k IS NULL OR o.ProductName IS DISTINCT FROM n.ProductName OR o.Price IS DISTINCT FROM n.Price OR o.CategoryID IS DISTINCT FROM n.CategoryID OR o.Class IS DISTINCT FROM n.Class OR o.ModifyDate IS DISTINCT FROM n.ModifyDate OR o.Resistant IS DISTINCT FROM n.Resistant OR o.IsAllergic IS DISTINCT FROM n.IsAllergic OR o.VitalityDays IS DISTINCT FROM n.VitalityDays
