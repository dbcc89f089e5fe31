-- Invoices for months on no day of which an assignment of the service runs.
WITH billed AS (
    SELECT DISTINCT invoice_key, service_id, amount, payer_id, invoice_no,
           make_date(CAST(period[4:7] AS INTEGER), CAST(period[1:2] AS INTEGER), 1) AS month
    FROM invoices
    WHERE regexp_full_match(period, '(0[1-9]|1[0-2])/[0-9]{4}') AND period[4:7] <> '0000'
      AND coalesce(lower(strip_accents(status)) <> 'anulada', true)
), covers AS (
    SELECT service_id, started_on, ended_on FROM assignments
    WHERE started_on IS NOT NULL AND (ended_on IS NULL OR ended_on >= started_on)
)
SELECT b.invoice_key, b.invoice_no, b.payer_id, b.service_id, b.amount, b.month,
       (SELECT max(c.ended_on) FROM covers c WHERE c.service_id = b.service_id AND c.started_on < b.month) AS last_covered_on
FROM billed b
JOIN services s ON s.service_id = b.service_id
WHERE lower(strip_accents(s.service_type)) <> 'terapias' AND s.student_id <> 522
  AND NOT EXISTS (
    SELECT 1 FROM covers c
    WHERE c.service_id = b.service_id AND c.started_on <= last_day(b.month) AND coalesce(c.ended_on >= b.month, true)
)
