-- Accepted sales lines of each file's first delivery, typed by position.
WITH first AS (
  SELECT file_name, min(received_at) AS first_at FROM landing_lines GROUP BY file_name
), lines AS (
  SELECT l.*, CASE WHEN suffix(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS text
  FROM landing_lines l JOIN first ON l.file_name = first.file_name AND l.received_at = first.first_at
  WHERE l.feed IN ('crm_sales')
), data AS (
  SELECT *, string_split(text, ',') AS f FROM lines WHERE line_no <> 1 AND text <> ''
), judged AS (
  SELECT *, CASE WHEN len(f) <> CASE feed WHEN 'crm_sales' THEN 9 END THEN 'field_count'
            WHEN CASE feed WHEN 'crm_sales' THEN NOT ((f[3] = '' OR (regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL)) AND (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL)) AND (f[5] = '' OR (regexp_full_match(f[5], '-?[0-9]+') AND try_cast(f[5] AS INTEGER) IS NOT NULL)) AND (f[6] = '' OR (regexp_full_match(f[6], '-?[0-9]+') AND try_cast(f[6] AS INTEGER) IS NOT NULL)) AND (f[7] = '' OR (regexp_full_match(f[7], '-?[0-9]+') AND try_cast(f[7] AS INTEGER) IS NOT NULL)) AND (f[8] = '' OR (regexp_full_match(f[8], '-?[0-9]+') AND try_cast(f[8] AS INTEGER) IS NOT NULL)) AND (f[9] = '' OR (regexp_full_match(f[9], '-?[0-9]+') AND try_cast(f[9] AS INTEGER) IS NOT NULL))) END THEN 'bad_value'
            WHEN CASE feed WHEN 'crm_sales' THEN (length(f[1]) > 50 OR length(f[2]) > 50 OR length(f[3]) > 50 OR length(f[4]) > 50 OR length(f[5]) > 50 OR length(f[6]) > 50 OR length(f[7]) > 50 OR length(f[8]) > 50 OR length(f[9]) > 50) END THEN 'too_long' END AS line_reason
  FROM data
), refused AS (
  SELECT file_name FROM judged GROUP BY file_name HAVING count(line_reason) > 10
), classified AS (
  SELECT j.*, coalesce(j.line_reason, CASE WHEN r.file_name IS NOT NULL THEN 'file_refused' END) AS reason
  FROM judged j LEFT JOIN refused r ON j.file_name = r.file_name
)
SELECT file_name, line_no,
       nullif(f[1], '') AS sls_ord_num,
       nullif(f[2], '') AS sls_prd_key,
       CAST(nullif(f[3], '') AS BIGINT) AS sls_cust_id,
       CAST(nullif(f[4], '') AS INTEGER) AS sls_order_dt,
       CAST(nullif(f[5], '') AS INTEGER) AS sls_ship_dt,
       CAST(nullif(f[6], '') AS INTEGER) AS sls_due_dt,
       CAST(nullif(f[7], '') AS INTEGER) AS sls_sales,
       CAST(nullif(f[8], '') AS INTEGER) AS sls_quantity,
       CAST(nullif(f[9], '') AS INTEGER) AS sls_price
FROM classified WHERE reason IS NULL
