-- Live invoices of one service, month and amount beyond the first that no credit note takes back.
WITH billed AS (
    SELECT DISTINCT invoice_key, service_id, amount, payer_id, invoice_no,
           make_date(CAST(period[4:7] AS INTEGER), CAST(period[1:2] AS INTEGER), 1) AS month
    FROM invoices
    WHERE regexp_full_match(period, '(0[1-9]|1[0-2])/[0-9]{4}') AND period[4:7] <> '0000'
      AND coalesce(lower(strip_accents(status)) <> 'anulada', true)
), counted AS (
    SELECT b.service_id, b.month, b.amount, count(*) AS invoices, list(b.invoice_key ORDER BY b.invoice_key) AS invoice_keys,
           (SELECT count(*) FROM billed c WHERE c.service_id = b.service_id AND c.month = b.month AND c.amount = -b.amount) AS credit_notes
    FROM billed b
    WHERE b.amount > 0 AND b.service_id IS NOT NULL
    GROUP BY b.service_id, b.month, b.amount
)
SELECT service_id, month, amount, invoices, credit_notes,
       CAST(amount * (invoices - credit_notes - 1) AS DECIMAL(28, 2)) AS excess_amount, invoice_keys
FROM counted WHERE invoices - credit_notes >= 2
