-- Per payer and issue month: invoices issued, collected, and collected within 60 days of submission, each invoice once.
WITH parsed AS (
    SELECT i.*,
           CASE WHEN regexp_full_match(i.issued_at, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(i.issued_at, '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(i.issued_at, '%Y-%m-%d') AS DATE) END AS strict_issue,
           CASE WHEN year(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS lenient_issue,
           CASE WHEN year(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS sent_day,
           CASE WHEN year(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS paid_day,
           lower(strip_accents(i.status)) = 'pendiente' AS is_pending,
           lower(strip_accents(i.status)) IN ('cobrada total', 'cobrada parcial') AS is_collected
    FROM invoices i
), per_invoice AS (
    SELECT DISTINCT a.invoice_key, a.payer_id, p.payer_name, date_trunc('month', a.lenient_issue) AS issue_month, a.amount,
           coalesce(a.is_collected, false) AS is_collected,
           coalesce(a.is_collected, false) AND coalesce(a.paid_day BETWEEN a.sent_day AND a.sent_day + INTERVAL 60 DAY, false) AS on_time
    FROM parsed a
    JOIN payers p ON a.payer_id = p.payer_id
    JOIN services s ON a.service_id = s.service_id
    WHERE a.lenient_issue IS NOT NULL
)
SELECT payer_id, max(payer_name) AS payer_name, CAST(issue_month AS DATE) AS issue_month,
       count(*) AS issued_invoices, CAST(sum(amount) AS DECIMAL(28, 2)) AS issued_amount,
       count(*) FILTER (WHERE is_collected) AS collected_invoices,
       count(*) FILTER (WHERE on_time) AS collected_on_time,
       count(*) FILTER (WHERE on_time) / count(*) AS on_time_share
FROM per_invoice
GROUP BY payer_id, issue_month
