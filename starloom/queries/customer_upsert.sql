-- Clean customers over the raw customers plus the accepted delivered customer lines.
WITH first AS (
  SELECT file_name, min(received_at) AS first_at FROM landing_lines GROUP BY file_name
), lines AS (
  SELECT l.*, CASE WHEN suffix(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS text
  FROM landing_lines l JOIN first ON l.file_name = first.file_name AND l.received_at = first.first_at
  WHERE l.feed IN ('crm_cust', 'crm_prd', 'crm_sales', 'erp_cust', 'erp_loc', 'erp_cat')
), data AS (
  SELECT *, string_split(text, ',') AS f FROM lines WHERE line_no <> 1 AND text <> ''
), judged AS (
  SELECT *, CASE WHEN len(f) <> CASE feed WHEN 'crm_cust' THEN 7 WHEN 'crm_prd' THEN 7 WHEN 'crm_sales' THEN 9 WHEN 'erp_cust' THEN 3 WHEN 'erp_loc' THEN 2 WHEN 'erp_cat' THEN 4 END THEN 'field_count'
            WHEN CASE feed WHEN 'crm_cust' THEN NOT ((f[1] = '' OR (regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL)) AND (f[7] = '' OR (regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(f[7] AS DATE) IS NOT NULL))) WHEN 'crm_prd' THEN NOT ((f[1] = '' OR (regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL)) AND (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL)) AND (f[6] = '' OR (regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND try_cast(f[6] AS TIMESTAMP) IS NOT NULL)) AND (f[7] = '' OR (regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND try_cast(f[7] AS TIMESTAMP) IS NOT NULL))) WHEN 'crm_sales' THEN NOT ((f[3] = '' OR (regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL)) AND (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL)) AND (f[5] = '' OR (regexp_full_match(f[5], '-?[0-9]+') AND try_cast(f[5] AS INTEGER) IS NOT NULL)) AND (f[6] = '' OR (regexp_full_match(f[6], '-?[0-9]+') AND try_cast(f[6] AS INTEGER) IS NOT NULL)) AND (f[7] = '' OR (regexp_full_match(f[7], '-?[0-9]+') AND try_cast(f[7] AS INTEGER) IS NOT NULL)) AND (f[8] = '' OR (regexp_full_match(f[8], '-?[0-9]+') AND try_cast(f[8] AS INTEGER) IS NOT NULL)) AND (f[9] = '' OR (regexp_full_match(f[9], '-?[0-9]+') AND try_cast(f[9] AS INTEGER) IS NOT NULL))) WHEN 'erp_cust' THEN NOT ((f[2] = '' OR (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(f[2] AS DATE) IS NOT NULL))) WHEN 'erp_loc' THEN NOT (TRUE) WHEN 'erp_cat' THEN NOT (TRUE) END THEN 'bad_value'
            WHEN CASE feed WHEN 'crm_cust' THEN (length(f[1]) > 50 OR length(f[2]) > 50 OR length(f[3]) > 50 OR length(f[4]) > 50 OR length(f[5]) > 50 OR length(f[6]) > 50 OR length(f[7]) > 50) WHEN 'crm_prd' THEN (length(f[1]) > 50 OR length(f[2]) > 50 OR length(f[3]) > 50 OR length(f[4]) > 50 OR length(f[5]) > 50 OR length(f[6]) > 50 OR length(f[7]) > 50) WHEN 'crm_sales' THEN (length(f[1]) > 50 OR length(f[2]) > 50 OR length(f[3]) > 50 OR length(f[4]) > 50 OR length(f[5]) > 50 OR length(f[6]) > 50 OR length(f[7]) > 50 OR length(f[8]) > 50 OR length(f[9]) > 50) WHEN 'erp_cust' THEN (length(f[1]) > 50 OR length(f[2]) > 50 OR length(f[3]) > 50) WHEN 'erp_loc' THEN (length(f[1]) > 50 OR length(f[2]) > 50) WHEN 'erp_cat' THEN (length(f[1]) > 50 OR length(f[2]) > 50 OR length(f[3]) > 50 OR length(f[4]) > 50) END THEN 'too_long' END AS line_reason
  FROM data
), refused AS (
  SELECT file_name FROM judged GROUP BY file_name HAVING count(line_reason) > 10
), classified AS (
  SELECT j.*, coalesce(j.line_reason, CASE WHEN r.file_name IS NOT NULL THEN 'file_refused' END) AS reason
  FROM judged j LEFT JOIN refused r ON j.file_name = r.file_name
), delivered AS (
  SELECT CAST(nullif(f[1], '') AS BIGINT) AS cst_id, nullif(f[2], '') AS cst_key, nullif(f[3], '') AS cst_firstname,
         nullif(f[4], '') AS cst_lastname, nullif(f[5], '') AS cst_material_status, nullif(f[6], '') AS cst_gender,
         CAST(nullif(f[7], '') AS DATE) AS cst_create_date
  FROM classified WHERE feed = 'crm_cust' AND reason IS NULL
), merged AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gender, cst_create_date FROM crm_cust_info
  UNION ALL SELECT * FROM delivered
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS LAST, cst_firstname NULLS LAST,
                    cst_lastname NULLS LAST, cst_material_status NULLS LAST, cst_gender NULLS LAST) AS rn
  FROM merged WHERE cst_id IS NOT NULL
)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gender, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date
FROM ranked WHERE rn = 1
