SELECT company, COUNT(*) AS lines, COUNT(DISTINCT partnum) AS distinct_parts
FROM order_line l
WHERE NOT EXISTS (SELECT 1 FROM product_item i WHERE i.company = l.company AND i.partnum = l.partnum)
GROUP BY company
