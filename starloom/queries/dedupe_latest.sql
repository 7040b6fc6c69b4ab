-- The whole newest raw row per customer id.
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gender, cst_create_date
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS LAST, cst_firstname NULLS LAST,
                    cst_lastname NULLS LAST, cst_material_status NULLS LAST, cst_gender NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL
) WHERE rn = 1
