-- Invoices joined to a known payer and service, one row per tag row (NULL tag if none).
SELECT i.invoice_key, i.invoice_no, i.amount, i.issued_at, i.submitted_on, i.paid_on, i.status, i.period,
       i.notes, i.payer_id, i.service_id, p.payer_name, s.student_id, s.first_name, s.last_name, t.tag
FROM invoices i
JOIN payers p ON i.payer_id = p.payer_id
JOIN services s ON i.service_id = s.service_id
LEFT JOIN invoice_tags t ON i.invoice_key = t.invoice_key
