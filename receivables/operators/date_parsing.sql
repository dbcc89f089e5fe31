-- Strict and lenient readings of the three text dates of every invoice row.
WITH parsed AS (
    SELECT i.*,
           CASE WHEN regexp_full_match(i.issued_at, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(i.issued_at, '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(i.issued_at, '%Y-%m-%d') AS DATE) END AS strict_issue,
           CASE WHEN year(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS lenient_issue,
           CASE WHEN year(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS sent_day,
           CASE WHEN year(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS paid_day,
           lower(strip_accents(i.status)) = 'pendiente' AS is_pending,
           lower(strip_accents(i.status)) IN ('cobrada total', 'cobrada parcial') AS is_collected
    FROM invoices i
)
SELECT invoice_key,
       CASE WHEN issued_at IS NULL OR issued_at = '' THEN 'missing'
            WHEN strict_issue IS NOT NULL THEN 'ok' ELSE 'rejected' END AS issued_state,
       strict_issue AS issued_on,
       CAST(year(lenient_issue) AS INTEGER) AS issue_year,
       sent_day AS submitted_date,
       paid_day AS paid_date
FROM parsed
