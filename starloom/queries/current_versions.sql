-- The last version of each full product key.
SELECT prd_id, cat_id, prd_key, prd_start_dt FROM (
  SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key,
         CAST(prd_start_dt AS DATE) AS prd_start_dt,
         lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) AS next_start
  FROM crm_prd_info
) WHERE next_start IS NULL
