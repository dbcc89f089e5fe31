-- One row per overdue invoice with its distinct tags sorted by code point.
WITH parsed AS (
    SELECT i.*,
           CASE WHEN regexp_full_match(i.issued_at, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(i.issued_at, '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(i.issued_at, '%Y-%m-%d') AS DATE) END AS strict_issue,
           CASE WHEN year(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS lenient_issue,
           CASE WHEN year(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS sent_day,
           CASE WHEN year(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS paid_day,
           lower(strip_accents(i.status)) = 'pendiente' AS is_pending,
           lower(strip_accents(i.status)) IN ('cobrada total', 'cobrada parcial') AS is_collected
    FROM invoices i
), overdue AS (
    SELECT DISTINCT a.invoice_key, a.invoice_no, CAST(floor(date_diff('second', CAST(strict_issue AS TIMESTAMP), TIMESTAMP '2026-03-02 11:00:00') / 86400) AS BIGINT) AS age_days
    FROM parsed a
    JOIN payers p ON a.payer_id = p.payer_id
    JOIN services s ON a.service_id = s.service_id
    WHERE a.is_pending AND year(a.strict_issue) IN (2025, 2026) AND CAST(floor(date_diff('second', CAST(strict_issue AS TIMESTAMP), TIMESTAMP '2026-03-02 11:00:00') / 86400) AS BIGINT) > 45
)
SELECT o.invoice_key, o.invoice_no, o.age_days,
       coalesce(list_sort(list_distinct(list(t.tag) FILTER (WHERE t.tag IS NOT NULL))), []) AS tags
FROM overdue o
LEFT JOIN invoice_tags t ON o.invoice_key = t.invoice_key
GROUP BY o.invoice_key, o.invoice_no, o.age_days
