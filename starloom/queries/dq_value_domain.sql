-- Product-line codes grouped ignoring case and trailing spaces.
SELECT min(prd_line) AS prd_line, count(*) AS n FROM crm_prd_info GROUP BY upper(rtrim(prd_line, ' '))
