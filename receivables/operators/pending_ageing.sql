-- Every pending invoice with a strict issue date and its age in days at 2026-03-02 11:00:00,
-- one row per tag row, any issue year.
WITH parsed AS (
    SELECT i.*,
           CASE WHEN regexp_full_match(i.issued_at, '\d{4}-\d{1,2}-\d{1,2}')
                 AND year(try_strptime(i.issued_at, '%Y-%m-%d')) >= 1
                THEN CAST(try_strptime(i.issued_at, '%Y-%m-%d') AS DATE) END AS issued_on
    FROM invoices i
    WHERE lower(strip_accents(i.status)) = 'pendiente'
)
SELECT a.invoice_no, a.amount, a.issued_on, a.submitted_on,
       CAST(floor(date_diff('second', CAST(a.issued_on AS TIMESTAMP),
                            TIMESTAMP '2026-03-02 11:00:00') / 86400) AS BIGINT) AS age_days,
       a.status, a.period, p.payer_name,
       coalesce(s.last_name, 'None') || ', ' || coalesce(s.first_name, 'None') AS student,
       a.notes, t.tag
FROM parsed a
JOIN payers p ON a.payer_id = p.payer_id
JOIN services s ON a.service_id = s.service_id
LEFT JOIN invoice_tags t ON a.invoice_key = t.invoice_key
WHERE a.issued_on IS NOT NULL
