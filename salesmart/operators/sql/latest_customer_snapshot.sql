SELECT company, custnum, custid, name, salesrepcode, etl_insert_date FROM (
    SELECT *, row_number() OVER (PARTITION BY company, custnum
        ORDER BY etl_insert_date DESC, custid DESC NULLS LAST, name DESC NULLS LAST, salesrepcode DESC NULLS LAST) AS rn
    FROM customer_account WHERE company IS NOT NULL AND custnum IS NOT NULL
) WHERE rn = 1
