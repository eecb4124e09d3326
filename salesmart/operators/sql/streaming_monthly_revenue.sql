-- Every line paired with every header of the same company and order number.
SELECT l.company, CAST(date_trunc('month', CAST(h.orderdate AS DATE)) AS DATE) AS revenue_month,
       COUNT(*) AS line_count,
       CAST(SUM(CAST(CAST(trim(l.price) AS DECIMAL(18,4)) * CAST(trim(l.orderqty) AS DECIMAL(14,4)) AS DECIMAL(24,8))) AS DECIMAL(38,8)) AS total_revenue
FROM order_line l JOIN order_header h ON l.company = h.company AND l.ordernum = h.ordernum
GROUP BY 1, 2
