-- Every distinct raw (amount, quantity, price) with the repaired amount.
SELECT DISTINCT sls_sales, sls_quantity, sls_price,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 THEN sls_quantity * abs(sls_price)
                 WHEN sls_quantity * abs(sls_price) IS NOT NULL AND sls_sales <> sls_quantity * abs(sls_price)
                   THEN sls_quantity * abs(sls_price)
                 ELSE sls_sales END AS INTEGER) AS amount
FROM crm_sales_details
