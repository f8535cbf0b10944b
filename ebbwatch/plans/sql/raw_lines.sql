-- Both yearly sheets under the column names of a line.
SELECT invoice AS invoice_no, stockcode AS stock_code, description, quantity, invoicedate AS invoice_date,
       price AS unit_price, customer_id AS distributor_id, country
FROM (SELECT * FROM sheet_year_one UNION ALL BY NAME SELECT * FROM sheet_year_two)
