WITH o AS (
    SELECT l.* FROM order_line l
    WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.company = l.company AND h.ordernum = l.ordernum)
)
SELECT company, COUNT(*) AS orphan_lines, COUNT(DISTINCT ordernum) AS distinct_orders,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM order_header h WHERE h.company = o.company
                        AND ltrim(h.ordernum, '0') = ltrim(o.ordernum, '0'))) AS zero_padded_lines
FROM o GROUP BY company
