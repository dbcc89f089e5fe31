-- Invoice keys delivered more than once, and whether all copies are equal (NULL equal to NULL).
SELECT invoice_key,
       count(*) AS copies,
       count(DISTINCT (invoice_no, amount, issued_at, submitted_on, paid_on, status, period, notes, payer_id, service_id)) = 1 AS identical
FROM invoices
GROUP BY invoice_key
HAVING count(*) > 1
