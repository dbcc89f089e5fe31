-- Overdue and collected-on-time row counts at 2026-03-02 11:00:00 and the publish decision.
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
), c AS (
    SELECT (SELECT count(*) FROM enriched WHERE is_pending AND strict_issue IS NOT NULL AND year(strict_issue) IN (2025, 2026) AND CAST(floor(date_diff('second', CAST(strict_issue AS TIMESTAMP), TIMESTAMP '2026-03-02 11:00:00') / 86400) AS BIGINT) > 45) AS overdue_rows,
           (SELECT count(*) FROM enriched WHERE is_collected AND year(lenient_issue) IN (2025, 2026) AND submitted_on IS NOT NULL AND paid_day BETWEEN sent_day AND sent_day + INTERVAL 60 DAY) AS collected_rows
)
SELECT overdue_rows, collected_rows, overdue_rows > 0 OR collected_rows > 0 AS published FROM c
