-- Each product version with its end rebuilt from the next version's start.
SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS start_date,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) AS DATE) - 1 AS end_date
FROM crm_prd_info
