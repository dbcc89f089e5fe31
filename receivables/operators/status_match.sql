-- Each stored status spelling with its row count and status class, ignoring case and accents only.
SELECT status,
       count(*) AS rows,
       coalesce(lower(strip_accents(status)) = 'pendiente', false) AS is_pending,
       coalesce(lower(strip_accents(status)) IN ('cobrada total', 'cobrada parcial'), false) AS is_collected
FROM invoices
GROUP BY status
