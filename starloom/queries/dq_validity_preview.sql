-- Source end beside the end rebuilt from the next version's start.
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
       lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) - INTERVAL 1 DAY AS rebuilt_end_dt
FROM crm_prd_info
