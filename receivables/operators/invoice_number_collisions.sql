-- Printed invoice numbers, as stored, shared by more than one invoice key.
SELECT invoice_no,
       count(DISTINCT invoice_key) AS invoice_keys,
       count(*) AS rows,
       min(invoice_key) AS first_key,
       max(invoice_key) AS last_key
FROM invoices
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
HAVING count(DISTINCT invoice_key) > 1
