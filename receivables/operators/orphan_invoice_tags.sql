-- Tag keys matching no invoice, with their tag rows.
SELECT t.invoice_key, count(*) AS tag_rows
FROM invoice_tags t
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_key = t.invoice_key)
GROUP BY t.invoice_key
