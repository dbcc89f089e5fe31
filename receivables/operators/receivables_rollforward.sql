-- Each payer's pending invoices at the start and end of every month from 2025-01 to 2026-06, and what moved between.
WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS TIMESTAMP) AS start
), moments AS (
    SELECT start AS moment FROM months UNION SELECT start + INTERVAL 1 MONTH FROM months
), known AS (
    SELECT DISTINCT i.invoice_key, i.payer_id, coalesce(i.amount, 0) AS amount
    FROM invoices i JOIN payers p ON i.payer_id = p.payer_id JOIN services s ON i.service_id = s.service_id
), log AS (
    SELECT invoice_key, changed_at, bool_or(coalesce(lower(strip_accents(status)) = 'pendiente', false)) AS pending,
           bool_or(coalesce(lower(strip_accents(status)) IN ('cobrada total', 'cobrada parcial'), false)) AS collected
    FROM invoice_status_history WHERE changed_at IS NOT NULL GROUP BY invoice_key, changed_at
), states AS (
    SELECT m.moment, l.invoice_key, arg_max(l.pending, l.changed_at) AS pending,
           arg_max(l.collected, l.changed_at) AND NOT arg_max(l.pending, l.changed_at) AS collected
    FROM moments m JOIN log l ON l.changed_at <= m.moment
    GROUP BY m.moment, l.invoice_key
), became AS (
    SELECT DISTINCT m.start, l.invoice_key
    FROM months m JOIN log l ON l.pending AND l.changed_at > m.start AND l.changed_at <= m.start + INTERVAL 1 MONTH
), moved AS (
    SELECT m.start, k.payer_id, k.amount, coalesce(b.pending, false) AS opening,
           NOT coalesce(b.pending, false) AND n.invoice_key IS NOT NULL AS added, e.collected, e.pending AS closing
    FROM months m
    JOIN states e ON e.moment = m.start + INTERVAL 1 MONTH
    JOIN known k ON k.invoice_key = e.invoice_key
    LEFT JOIN states b ON b.moment = m.start AND b.invoice_key = e.invoice_key
    LEFT JOIN became n ON n.start = m.start AND n.invoice_key = e.invoice_key
    WHERE coalesce(b.pending, false) OR n.invoice_key IS NOT NULL
)
SELECT payer_id, CAST(start AS DATE) AS month,
       count(*) FILTER (WHERE opening) AS opening_invoices, CAST(coalesce(sum(amount) FILTER (WHERE opening), 0) AS DECIMAL(28, 2)) AS opening_amount,
       count(*) FILTER (WHERE added) AS added_invoices, CAST(coalesce(sum(amount) FILTER (WHERE added), 0) AS DECIMAL(28, 2)) AS added_amount,
       count(*) FILTER (WHERE collected) AS collected_invoices, CAST(coalesce(sum(amount) FILTER (WHERE collected), 0) AS DECIMAL(28, 2)) AS collected_amount,
       count(*) FILTER (WHERE NOT collected AND NOT closing) AS other_invoices,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT collected AND NOT closing), 0) AS DECIMAL(28, 2)) AS other_amount,
       count(*) FILTER (WHERE closing) AS closing_invoices, CAST(coalesce(sum(amount) FILTER (WHERE closing), 0) AS DECIMAL(28, 2)) AS closing_amount
FROM moved
GROUP BY payer_id, start
