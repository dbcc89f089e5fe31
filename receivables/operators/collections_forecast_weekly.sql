-- Expected payments of the open invoices in each of the 13 weeks after 2026-03-02.
WITH parsed AS (
    SELECT i.*, CASE WHEN year(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS sent_day, CASE WHEN year(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS paid_day,
           coalesce(lower(strip_accents(i.status)) = 'pendiente', false) AS is_open
    FROM invoices i
), durations AS (
    SELECT DISTINCT a.invoice_key, a.payer_id, a.amount, a.is_open,
           date_diff('day', a.sent_day, CASE WHEN a.is_open THEN DATE '2026-03-02' ELSE a.paid_day END) AS day
    FROM parsed a
    JOIN payers p ON a.payer_id = p.payer_id
    JOIN services s ON a.service_id = s.service_id
    WHERE a.is_open OR lower(strip_accents(a.status)) IN ('cobrada total', 'cobrada parcial')
), steps AS (
    SELECT d.payer_id, d.day, count(*) AS paid,
           (SELECT count(*) FROM durations r WHERE r.payer_id = d.payer_id AND r.day >= d.day) AS at_risk
    FROM durations d
    WHERE d.day >= 0 AND NOT d.is_open
    GROUP BY d.payer_id, d.day
), curve AS (
    SELECT payer_id, day, at_risk, paid,
           product(1 - paid / at_risk) OVER (PARTITION BY payer_id ORDER BY day) AS unpaid_share
    FROM steps
), weeks AS (
    SELECT unnest(range(1, 14)) AS week
), open_invoices AS (
    SELECT payer_id, day, count(*) AS invoices, coalesce(sum(amount), 0) AS amount
    FROM durations WHERE is_open AND day >= 0 GROUP BY payer_id, day
), days AS (
    SELECT payer_id, day AS at FROM open_invoices
    UNION SELECT payer_id, day + 7 * week FROM open_invoices, weeks
), shares AS (
    SELECT d.payer_id, d.at, coalesce(arg_max(c.unpaid_share, c.day), 1) AS share
    FROM days d LEFT JOIN curve c ON c.payer_id = d.payer_id AND c.day <= d.at
    GROUP BY d.payer_id, d.at
)
SELECT o.payer_id, CAST(w.week AS INTEGER) AS week, CAST(sum(o.invoices) AS BIGINT) AS open_invoices,
       sum(o.invoices * (b.share - e.share) / n.share) AS expected_invoices,
       sum(CAST(o.amount AS DOUBLE) * (b.share - e.share) / n.share) AS expected_amount
FROM open_invoices o, weeks w, shares n, shares b, shares e
WHERE n.payer_id = o.payer_id AND n.at = o.day
  AND b.payer_id = o.payer_id AND b.at = o.day + 7 * (w.week - 1)
  AND e.payer_id = o.payer_id AND e.at = o.day + 7 * w.week
GROUP BY o.payer_id, w.week
