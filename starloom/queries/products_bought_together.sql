WITH items AS (
  SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM crm_sales_details
), holding AS (
  SELECT p, count(*) AS n FROM items GROUP BY p
)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
  count(*) * (SELECT count(DISTINCT o) FROM items)::DOUBLE / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM items a JOIN items b ON a.o = b.o AND a.p < b.p JOIN holding x ON x.p = a.p JOIN holding y ON y.p = b.p
GROUP BY a.p, b.p
