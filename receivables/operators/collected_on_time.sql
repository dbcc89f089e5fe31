-- Collected invoices issued in 2025 or 2026 (lenient issue date) whose lenient payment date
-- lies from the lenient submission date to 60 days after it, one row per tag row.
WITH parsed AS (
    SELECT i.*,
           CASE WHEN year(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1
                THEN CAST(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS issued_day,
           CASE WHEN year(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1
                THEN CAST(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS sent_day,
           CASE WHEN year(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1
                THEN CAST(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS paid_day
    FROM invoices i
    WHERE lower(strip_accents(i.status)) IN ('cobrada total', 'cobrada parcial')
)
SELECT a.invoice_no, a.amount, a.issued_day AS issued_on, a.sent_day AS submitted_on,
       a.paid_day AS paid_on, a.status, a.period, p.payer_name,
       coalesce(s.last_name, 'None') || ', ' || coalesce(s.first_name, 'None') AS student,
       '' AS follow_up, a.notes, t.tag
FROM parsed a
JOIN payers p ON a.payer_id = p.payer_id
JOIN services s ON a.service_id = s.service_id
LEFT JOIN invoice_tags t ON a.invoice_key = t.invoice_key
WHERE year(a.issued_day) IN (2025, 2026)
  AND a.paid_day BETWEEN a.sent_day AND a.sent_day + INTERVAL 60 DAY
