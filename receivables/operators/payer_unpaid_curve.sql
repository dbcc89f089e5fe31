-- Kaplan-Meier estimate of each payer's invoices unpaid by days since submission, at 2026-03-02.
WITH parsed AS (
    SELECT i.*, CASE WHEN year(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS sent_day, CASE WHEN year(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS paid_day,
           coalesce(lower(strip_accents(i.status)) = 'pendiente', false) AS is_open
    FROM invoices i
), durations AS (
    SELECT DISTINCT a.invoice_key, a.payer_id, a.amount, a.is_open,
           date_diff('day', a.sent_day, CASE WHEN a.is_open THEN DATE '2026-03-02' ELSE a.paid_day END) AS day
    FROM parsed a
    JOIN payers p ON a.payer_id = p.payer_id
    JOIN services s ON a.service_id = s.service_id
    WHERE a.is_open OR lower(strip_accents(a.status)) IN ('cobrada total', 'cobrada parcial')
), steps AS (
    SELECT d.payer_id, d.day, count(*) AS paid,
           (SELECT count(*) FROM durations r WHERE r.payer_id = d.payer_id AND r.day >= d.day) AS at_risk
    FROM durations d
    WHERE d.day >= 0 AND NOT d.is_open
    GROUP BY d.payer_id, d.day
), curve AS (
    SELECT payer_id, day, at_risk, paid,
           product(1 - paid / at_risk) OVER (PARTITION BY payer_id ORDER BY day) AS unpaid_share
    FROM steps
)
SELECT payer_id, CAST(day AS INTEGER) AS day, at_risk, paid, unpaid_share FROM curve
