-- Invoices dropped by the payer or service join, with the reason on each side.
SELECT DISTINCT i.invoice_key, i.invoice_no, i.status,
       CASE WHEN i.payer_id IS NULL THEN 'null' WHEN p.payer_id IS NULL THEN 'unknown' END AS payer_problem,
       CASE WHEN i.service_id IS NULL THEN 'null' WHEN s.service_id IS NULL THEN 'unknown' END AS service_problem
FROM invoices i
LEFT JOIN payers p ON i.payer_id = p.payer_id
LEFT JOIN services s ON i.service_id = s.service_id
WHERE p.payer_id IS NULL OR s.service_id IS NULL
