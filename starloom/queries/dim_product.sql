-- Current product versions (no later version of the same full raw key) with
-- their category, numbered by start date, product number ignoring case,
-- product id and the remaining columns, NULLs last.
WITH prd AS (
  SELECT prd_id,
         replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
         substr(prd_key, 7) AS product_number,
         prd_nm,
         coalesce(prd_cost, 0) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountian' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         CAST(prd_start_dt AS DATE) AS start_date,
         lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) AS next_start
  FROM crm_prd_info
), cur AS (
  SELECT p.prd_id AS product_id, p.product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, c.cat AS category_name, c.subcat AS subcategory,
         c.maintenance, p.prd_cost AS cost, p.prd_line AS product_line, p.start_date
  FROM prd p
  LEFT JOIN erp_px_cat_g1v2 c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
  WHERE p.next_start IS NULL
)
SELECT row_number() OVER (
         ORDER BY start_date NULLS LAST, upper(product_number) NULLS LAST, product_id NULLS LAST,
                  product_name NULLS LAST, category_id NULLS LAST, category_name NULLS LAST,
                  subcategory NULLS LAST, maintenance NULLS LAST, cost NULLS LAST,
                  product_line NULLS LAST, product_number NULLS LAST) AS product_key,
       product_id, product_number, product_name, category_id, category_name, subcategory,
       maintenance, cost, product_line, start_date
FROM cur
