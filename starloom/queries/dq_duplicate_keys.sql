-- Raw customer ids occurring more than once, plus the NULL id group.
SELECT cst_id, count(*) AS n FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
