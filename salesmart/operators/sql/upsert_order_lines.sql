SELECT company, ordernum, orderline, partnum, price, orderqty, etl_insert_date FROM (
    SELECT *, row_number() OVER (PARTITION BY company, ordernum, orderline
        ORDER BY etl_insert_date DESC, partnum DESC NULLS LAST, price DESC NULLS LAST, orderqty DESC NULLS LAST) AS rn
    FROM order_line WHERE company IS NOT NULL AND ordernum IS NOT NULL AND orderline IS NOT NULL
) WHERE rn = 1
