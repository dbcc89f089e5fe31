-- Overdue report rows and invoices at 11:00 on every Monday from 2025-01-06 to 2026-06-29, by brute force.
WITH parsed AS (
    SELECT i.*,
           CASE WHEN regexp_full_match(i.issued_at, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(i.issued_at, '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(i.issued_at, '%Y-%m-%d') AS DATE) END AS strict_issue,
           CASE WHEN year(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS lenient_issue,
           CASE WHEN year(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS sent_day,
           CASE WHEN year(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS paid_day,
           lower(strip_accents(i.status)) = 'pendiente' AS is_pending,
           lower(strip_accents(i.status)) IN ('cobrada total', 'cobrada parcial') AS is_collected
    FROM invoices i
), enriched AS (
    SELECT a.*, p.payer_name, s.student_id, s.first_name, s.last_name, t.tag
    FROM parsed a
    JOIN payers p ON a.payer_id = p.payer_id
    JOIN services s ON a.service_id = s.service_id
    LEFT JOIN invoice_tags t ON a.invoice_key = t.invoice_key
), weeks AS (SELECT DATE '2025-01-06' + CAST(7 * w AS INTEGER) AS monday FROM range(0, 78) t(w))
SELECT CAST(w.monday AS TIMESTAMP) + INTERVAL 11 HOUR AS as_of,
       count(e.invoice_key) AS overdue_rows,
       count(DISTINCT e.invoice_key) AS overdue_invoices
FROM weeks w
LEFT JOIN enriched e
  ON e.is_pending AND year(e.strict_issue) IN (2025, 2026)
 AND floor(date_diff('second', CAST(e.strict_issue AS TIMESTAMP), CAST(w.monday AS TIMESTAMP) + INTERVAL 11 HOUR) / 86400) > 45
GROUP BY w.monday
