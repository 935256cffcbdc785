-- Customer ids given with two or more distinct rows in the extract.
WITH l AS (SELECT trim(CustomerID, ' ') AS id, * FROM customers_csv WHERE line_no <> 1 AND CustomerID IS NOT NULL),
d AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT id, CustomerID, FirstName, MiddleInitial, LastName, CityID, Address FROM l) GROUP BY id),
g AS (SELECT id, count(*) AS lines, arg_max(file_name, (file_name, line_no)) AS last_file, arg_max(line_no, (file_name, line_no)) AS last_line_no FROM l GROUP BY id)
SELECT g.id AS CustomerID, lines, versions, last_file, last_line_no FROM g JOIN d USING (id) WHERE versions >= 2
