SELECT 'order_header' AS table_name, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT 1 FROM order_header GROUP BY company, ordernum HAVING COUNT(*) > 1)) AS repeated_keys,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT company, ordernum FROM order_header)) AS extra_key_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_header)) AS exact_repeats
FROM order_header
UNION ALL
SELECT 'order_line', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT 1 FROM order_line GROUP BY company, ordernum, orderline HAVING COUNT(*) > 1)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT company, ordernum, orderline FROM order_line)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_line))
FROM order_line
UNION ALL
SELECT 'customer_account', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT 1 FROM customer_account GROUP BY company, custnum HAVING COUNT(*) > 1)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT company, custnum FROM customer_account)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_account))
FROM customer_account
UNION ALL
SELECT 'sales_rep', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT 1 FROM sales_rep GROUP BY company, salesrepcode HAVING COUNT(*) > 1)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT company, salesrepcode FROM sales_rep)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_rep))
FROM sales_rep
UNION ALL
SELECT 'product_item', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT 1 FROM product_item GROUP BY company, partnum HAVING COUNT(*) > 1)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT company, partnum FROM product_item)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_item))
FROM product_item
