-- Distinct (invoice, raw text) of pending invoices seen by the reports whose issue date is present but not strict.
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
SELECT DISTINCT a.invoice_no, a.issued_at AS raw_value
FROM parsed a
JOIN payers p ON a.payer_id = p.payer_id
JOIN services s ON a.service_id = s.service_id
WHERE a.is_pending AND a.issued_at IS NOT NULL AND a.issued_at <> '' AND a.strict_issue IS NULL
