-- Address classes of every data line of the customer extract, first matching class wins.
SELECT CASE WHEN Address IS NULL THEN 'null'
            WHEN Address = '' THEN 'empty'
            WHEN regexp_matches(Address, '^\s+$') THEN 'blank'
            WHEN regexp_matches(Address, '[\n\r]') THEN 'multiline'
            WHEN length(Address) > 200 THEN 'long'
            ELSE 'ok' END AS addr_class,
       count(*) AS lines
FROM customers_csv WHERE line_no <> 1 GROUP BY 1
