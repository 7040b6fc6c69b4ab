-- Every distinct raw code of the four coded attributes with its label.
SELECT DISTINCT 'marital_status' AS domain, cst_material_status AS code,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS label
FROM crm_cust_info
UNION ALL
SELECT DISTINCT 'crm_gender', cst_gender,
       CASE upper(trim(cst_gender, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END
FROM crm_cust_info
UNION ALL
SELECT DISTINCT 'product_line', prd_line,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountian' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END
FROM crm_prd_info
UNION ALL
SELECT DISTINCT 'erp_gender', gen,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END
FROM erp_cust_az12
