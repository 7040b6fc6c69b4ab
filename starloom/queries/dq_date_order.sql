-- Clean order lines ordered after their ship or due date.
WITH sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         CASE WHEN sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
              ELSE CAST(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
         CASE WHEN sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN NULL
              ELSE CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
         CASE WHEN sls_due_dt = 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 THEN NULL
              ELSE CAST(strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
         CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 THEN sls_quantity * abs(sls_price)
                   WHEN sls_quantity * abs(sls_price) IS NOT NULL AND sls_sales <> sls_quantity * abs(sls_price)
                     THEN sls_quantity * abs(sls_price)
                   ELSE sls_sales END AS INTEGER) AS sls_sales,
         sls_quantity,
         CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                   THEN CAST(trunc(sls_sales / nullif(sls_quantity, 0)) AS BIGINT)
                   ELSE sls_price END AS INTEGER) AS sls_price
  FROM crm_sales_details
)
SELECT * FROM sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
