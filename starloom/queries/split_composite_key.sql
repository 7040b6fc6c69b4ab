-- Category id and product number of each product key.
SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS product_number
FROM crm_prd_info
