-- Distinct order numbers numbered 1..N in binary order.
SELECT sls_ord_num, row_number() OVER (ORDER BY sls_ord_num) AS order_key
FROM (SELECT DISTINCT sls_ord_num FROM crm_sales_details)
