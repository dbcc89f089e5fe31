-- Pending invoices and exact amounts per payer in ageing buckets at 2026-03-02 11:00:00, each invoice once.
WITH parsed AS (
    SELECT i.*,
           CASE WHEN regexp_full_match(i.issued_at, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(i.issued_at, '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(i.issued_at, '%Y-%m-%d') AS DATE) END AS strict_issue,
           CASE WHEN year(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS lenient_issue,
           CASE WHEN year(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS sent_day,
           CASE WHEN year(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS paid_day,
           lower(strip_accents(i.status)) = 'pendiente' AS is_pending,
           lower(strip_accents(i.status)) IN ('cobrada total', 'cobrada parcial') AS is_collected
    FROM invoices i
), pending AS (
    SELECT DISTINCT a.invoice_key, a.payer_id, p.payer_name, a.amount, CAST(floor(date_diff('second', CAST(strict_issue AS TIMESTAMP), TIMESTAMP '2026-03-02 11:00:00') / 86400) AS BIGINT) AS age_days
    FROM parsed a
    JOIN payers p ON a.payer_id = p.payer_id
    JOIN services s ON a.service_id = s.service_id
    WHERE a.is_pending AND a.strict_issue IS NOT NULL
)
SELECT payer_id, max(payer_name) AS payer_name,
       count(*) FILTER (WHERE age_days <= 30) AS invoices_0_30,
       CAST(sum(amount) FILTER (WHERE age_days <= 30) AS DECIMAL(28, 2)) AS amount_0_30,
       count(*) FILTER (WHERE age_days > 30 AND age_days <= 60) AS invoices_31_60,
       CAST(sum(amount) FILTER (WHERE age_days > 30 AND age_days <= 60) AS DECIMAL(28, 2)) AS amount_31_60,
       count(*) FILTER (WHERE age_days > 60 AND age_days <= 90) AS invoices_61_90,
       CAST(sum(amount) FILTER (WHERE age_days > 60 AND age_days <= 90) AS DECIMAL(28, 2)) AS amount_61_90,
       count(*) FILTER (WHERE age_days > 90) AS invoices_over_90,
       CAST(sum(amount) FILTER (WHERE age_days > 90) AS DECIMAL(28, 2)) AS amount_over_90,
       count(*) AS pending_invoices,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS pending_amount
FROM pending
GROUP BY payer_id
