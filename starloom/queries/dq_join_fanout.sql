-- Customers that the ERP joins turn into several rows.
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
), demo AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate <= DATE '2026-01-01' THEN bdate END AS bdate,
         CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
  FROM erp_cust_az12
), loc AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
              WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
              ELSE trim(cntry, ' ') END AS cntry
  FROM erp_loc_a101
)
SELECT c.cst_id, count(*) AS n
FROM cust c
LEFT JOIN demo d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
LEFT JOIN loc l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
GROUP BY c.cst_id HAVING count(*) > 1
