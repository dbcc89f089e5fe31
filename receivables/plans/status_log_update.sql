-- Entries that the log of status changes lacks at 2026-03-02 11:00:00.
WITH latest AS (
    SELECT invoice_key, max(changed_at) AS changed_at FROM invoice_status_history
    WHERE changed_at <= TIMESTAMP '2026-03-02 11:00:00' GROUP BY invoice_key
)
SELECT DISTINCT i.invoice_key, i.status, TIMESTAMP '2026-03-02 11:00:00' AS changed_at
FROM invoices i
WHERE NOT EXISTS (
    SELECT 1 FROM latest l JOIN invoice_status_history h ON h.invoice_key = l.invoice_key AND h.changed_at = l.changed_at
    WHERE l.invoice_key = i.invoice_key AND h.status IS NOT DISTINCT FROM i.status
)
