-- Product costs with NULL replaced by zero.
SELECT prd_id, coalesce(prd_cost, 0) AS prd_cost FROM crm_prd_info
