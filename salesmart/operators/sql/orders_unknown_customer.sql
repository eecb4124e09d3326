WITH h AS (
    SELECT h.company, h.custnum,
           NOT EXISTS (SELECT 1 FROM customer_account c WHERE c.company = h.company AND c.custnum = h.custnum) AS unknown
    FROM order_header h
)
SELECT company, COUNT(*) FILTER (WHERE unknown) AS orders,
       COUNT(DISTINCT custnum) FILTER (WHERE unknown) AS distinct_customers,
       COUNT(*) FILTER (WHERE unknown) / COUNT(*) AS share
FROM h GROUP BY company HAVING COUNT(*) FILTER (WHERE unknown) > 0
