-- Row counts of the four extracts at 2026-03-02 11:00:00, as the weekly job takes them.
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
)
SELECT (SELECT count(*) FROM enriched WHERE is_pending AND year(lenient_issue) IN (2025, 2026)) AS pending_in_years,
       (SELECT count(*) FROM enriched WHERE is_pending) AS pending_all,
       (SELECT count(*) FROM enriched WHERE is_collected AND year(lenient_issue) IN (2025, 2026) AND submitted_on IS NOT NULL AND paid_day BETWEEN sent_day AND sent_day + INTERVAL 60 DAY) AS collected,
       (SELECT count(*) FROM watched w LEFT JOIN history h ON w.service_id = h.service_id
         WHERE date_diff('day', coalesce(h.last_end, w.activated_on), DATE '2026-03-02') > 60) AS unstaffed
