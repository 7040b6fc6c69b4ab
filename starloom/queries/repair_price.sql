-- Every distinct raw (amount, quantity, price) with the repaired price.
SELECT DISTINCT sls_sales, sls_quantity, sls_price,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN CAST(trunc(sls_sales / nullif(sls_quantity, 0)) AS BIGINT)
                 ELSE sls_price END AS INTEGER) AS price
FROM crm_sales_details
