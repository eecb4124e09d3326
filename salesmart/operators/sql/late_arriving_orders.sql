WITH h AS (
    SELECT company, CAST(date_trunc('month', CAST(orderdate AS DATE)) AS DATE) AS order_month,
           epoch_us(etl_insert_date) - CAST(epoch(CAST(orderdate AS DATE)) AS BIGINT) * 1000000 AS lag_us
    FROM order_header WHERE orderdate IS NOT NULL
)
SELECT company, order_month, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE lag_us > 30 * 86400000000) AS late_orders,
       COUNT(*) FILTER (WHERE lag_us > 30 * 86400000000) / COUNT(*) AS late_share,
       CAST(floor(MAX(lag_us) / 86400000000) AS BIGINT) AS max_lag_days
FROM h GROUP BY 1, 2
