-- Newest raw row per customer id (NULL dates lose, ties by the other raw
-- columns ascending, NULLs last), names trimmed, codes decoded.
WITH ranked AS (
  SELECT *,
         row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST,
                    cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST,
                    cst_lastname ASC NULLS LAST, cst_material_status ASC NULLS LAST,
                    cst_gender ASC NULLS LAST) AS rn
  FROM crm_cust_info
  WHERE cst_id IS NOT NULL
)
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gender, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date
FROM ranked
WHERE rn = 1
