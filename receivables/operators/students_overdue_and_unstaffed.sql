-- Students with overdue invoices and an unstaffed service at 2026-03-02 11:00:00.
WITH parsed AS (
    SELECT i.*,
           CASE WHEN regexp_full_match(i.issued_at, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(i.issued_at, '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(i.issued_at, '%Y-%m-%d') AS DATE) END AS strict_issue,
           CASE WHEN year(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS lenient_issue,
           CASE WHEN year(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS sent_day,
           CASE WHEN year(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS paid_day,
           lower(strip_accents(i.status)) = 'pendiente' AS is_pending,
           lower(strip_accents(i.status)) IN ('cobrada total', 'cobrada parcial') AS is_collected
    FROM invoices i
), watched AS (
    SELECT *
    FROM services
    WHERE service_type IS NOT NULL
      AND lower(strip_accents(service_type)) <> 'terapias'
      AND assistant_id IS NULL
      AND state = 1
      AND student_id IS NOT NULL
      AND student_id <> 522
), history AS (
    SELECT service_id, count(*) AS assignment_rows, max(ended_on) AS last_end, min(started_on) AS first_start
    FROM assignments
    GROUP BY service_id
), overdue AS (
    SELECT s.student_id, count(DISTINCT a.invoice_key) AS overdue_invoices
    FROM parsed a
    JOIN payers p ON a.payer_id = p.payer_id
    JOIN services s ON a.service_id = s.service_id
    WHERE a.is_pending AND year(a.strict_issue) IN (2025, 2026) AND CAST(floor(date_diff('second', CAST(strict_issue AS TIMESTAMP), TIMESTAMP '2026-03-02 11:00:00') / 86400) AS BIGINT) > 45 AND s.student_id IS NOT NULL
    GROUP BY s.student_id
), unstaffed AS (
    SELECT w.student_id, count(*) AS unstaffed_services
    FROM watched w LEFT JOIN history h ON w.service_id = h.service_id
    WHERE date_diff('day', coalesce(h.last_end, w.activated_on), DATE '2026-03-02') > 60
    GROUP BY w.student_id
)
SELECT o.student_id, o.overdue_invoices, u.unstaffed_services
FROM overdue o JOIN unstaffed u ON o.student_id = u.student_id
