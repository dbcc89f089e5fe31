-- Runs of months without a bill between two billed months of a service.
WITH billed AS (
    SELECT DISTINCT invoice_key, service_id, amount, payer_id, invoice_no,
           make_date(CAST(period[4:7] AS INTEGER), CAST(period[1:2] AS INTEGER), 1) AS month
    FROM invoices
    WHERE regexp_full_match(period, '(0[1-9]|1[0-2])/[0-9]{4}') AND period[4:7] <> '0000'
      AND coalesce(lower(strip_accents(status)) <> 'anulada', true)
), pairs AS (
    SELECT b.service_id, b.month, (SELECT min(n.month) FROM billed n WHERE n.service_id = b.service_id AND n.month > b.month) AS next_month
    FROM (SELECT DISTINCT service_id, month FROM billed) b
)
SELECT p.service_id, s.student_id, CAST(p.month + INTERVAL 1 MONTH AS DATE) AS first_month,
       CAST(p.next_month - INTERVAL 1 MONTH AS DATE) AS last_month,
       CAST(date_diff('month', p.month, p.next_month) - 1 AS INTEGER) AS months
FROM pairs p JOIN services s ON p.service_id = s.service_id
WHERE date_diff('month', p.month, p.next_month) > 1
