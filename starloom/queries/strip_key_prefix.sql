-- Every distinct ERP customer key with one 'NAS' prefix (any case) removed.
SELECT DISTINCT cid, CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS customer_key
FROM erp_cust_az12
