-- Every distinct location key with its hyphens removed.
SELECT DISTINCT cid, replace(cid, '-', '') AS customer_key FROM erp_loc_a101
