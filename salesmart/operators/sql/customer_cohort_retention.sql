WITH a AS (
    SELECT DISTINCT company, custnum, CAST(date_trunc('month', CAST(orderdate AS DATE)) AS DATE) AS month
    FROM order_header WHERE company IS NOT NULL AND custnum IS NOT NULL AND orderdate IS NOT NULL
), f AS (
    SELECT company, custnum, MIN(month) AS cohort_month FROM a GROUP BY company, custnum
), s AS (
    SELECT company, cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1, 2
)
SELECT a.company, f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers, ANY_VALUE(s.cohort_size) AS cohort_size
FROM a JOIN f USING (company, custnum) JOIN s ON s.company = a.company AND s.cohort_month = f.cohort_month
GROUP BY 1, 2, 3
