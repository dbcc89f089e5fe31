-- Pending and overdue invoices each Monday at 11:00, by the status recorded last before it.
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-01-06 11:00:00', TIMESTAMP '2026-06-29 11:00:00', INTERVAL 7 DAY)) AS as_of
), latest AS (
    SELECT r.as_of, h.invoice_key, max(h.changed_at) AS recorded_at
    FROM runs r
    JOIN invoice_status_history h ON h.changed_at <= r.as_of
    GROUP BY r.as_of, h.invoice_key
), recorded AS (
    SELECT l.as_of, l.invoice_key, l.recorded_at, min(h.status) AS status,
           bool_or(coalesce(lower(strip_accents(h.status)) = 'pendiente', false)) AS is_pending
    FROM latest l
    JOIN invoice_status_history h ON h.invoice_key = l.invoice_key AND h.changed_at = l.recorded_at
    GROUP BY l.as_of, l.invoice_key, l.recorded_at
), candidates AS (
    SELECT DISTINCT i.invoice_key, i.invoice_no, i.payer_id, p.payer_name, i.amount, CASE WHEN regexp_full_match(i.issued_at, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(i.issued_at, '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(i.issued_at, '%Y-%m-%d') AS DATE) END AS issued_on
    FROM invoices i
    JOIN payers p ON i.payer_id = p.payer_id
    JOIN services s ON i.service_id = s.service_id
), listed AS (
    SELECT r.as_of, r.is_pending, r.status, r.recorded_at, c.*, date_diff('day', c.issued_on, CAST(r.as_of AS DATE)) AS age_days,
           r.is_pending AND year(c.issued_on) IN (2025, 2026) AND date_diff('day', c.issued_on, CAST(r.as_of AS DATE)) > 45 AS is_overdue
    FROM recorded r
    JOIN candidates c ON r.invoice_key = c.invoice_key AND c.issued_on IS NOT NULL
)
SELECT r.as_of, count(*) FILTER (WHERE l.is_pending) AS pending_invoices,
       count(*) FILTER (WHERE l.is_overdue) AS overdue_invoices,
       CAST(sum(l.amount) FILTER (WHERE l.is_overdue) AS DECIMAL(28, 2)) AS overdue_amount
FROM runs r
LEFT JOIN listed l ON l.as_of = r.as_of
GROUP BY r.as_of
