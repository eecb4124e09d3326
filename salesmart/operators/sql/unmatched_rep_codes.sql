SELECT company, salesrepcode, COUNT(*) AS customer_rows, COUNT(DISTINCT custnum) AS distinct_customers
FROM customer_account c
WHERE salesrepcode IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sales_rep r WHERE r.company = c.company AND r.salesrepcode = c.salesrepcode)
GROUP BY company, salesrepcode
