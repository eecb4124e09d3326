SELECT company, ordernum, custnum, orderdate, cogs, etl_insert_date FROM (
    SELECT *, row_number() OVER (PARTITION BY company, ordernum
        ORDER BY etl_insert_date DESC, custnum DESC NULLS LAST, orderdate DESC NULLS LAST, cogs DESC NULLS LAST) AS rn
    FROM order_header WHERE company IS NOT NULL AND ordernum IS NOT NULL
) WHERE rn = 1
