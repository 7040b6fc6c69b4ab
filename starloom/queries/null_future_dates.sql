-- Every distinct birthdate, kept up to 2026-01-01.
SELECT DISTINCT bdate, CASE WHEN bdate <= DATE '2026-01-01' THEN bdate END AS kept
FROM erp_cust_az12 WHERE bdate IS NOT NULL
