-- Raw against clean row counts per table.
WITH cust AS (
  SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
         CASE upper(trim(cst_gender, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
         cst_create_date
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY cst_id
             ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS LAST, cst_firstname NULLS LAST,
                      cst_lastname NULLS LAST, cst_material_status NULLS LAST, cst_gender NULLS LAST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT * , clean_rows = expected_rows AS ok FROM (
  SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS raw_rows,
         (SELECT count(*) FROM cust) AS clean_rows, (SELECT count(DISTINCT cst_id) FROM crm_cust_info) AS expected_rows
  UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM crm_prd_info)
  UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM crm_sales_details)
  UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM erp_cust_az12)
  UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM erp_loc_a101)
  UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM erp_px_cat_g1v2)
)
