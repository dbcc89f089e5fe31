-- Every invoice once, by the report it reached at 2026-03-02 11:00:00 or why it reached none.
WITH parsed AS (
    SELECT DISTINCT i.invoice_key, i.status, i.amount, i.payer_id, i.service_id, i.issued_at,
           CASE WHEN regexp_full_match(i.issued_at, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(i.issued_at, '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(i.issued_at, '%Y-%m-%d') AS DATE) END AS strict_issue, CASE WHEN year(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END AS lenient_issue,
           date_diff('day', CASE WHEN year(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN year(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(i.paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END) AS days,
           lower(strip_accents(i.status)) AS word
    FROM invoices i
)
SELECT CASE WHEN payer_id IS NULL OR payer_id NOT IN (SELECT payer_id FROM payers) THEN 'unknown_payer'
            WHEN service_id IS NULL OR service_id NOT IN (SELECT service_id FROM services) THEN 'unknown_service'
            WHEN word = 'pendiente' AND coalesce(issued_at, '') = '' THEN 'no_issue_date'
            WHEN word = 'pendiente' AND strict_issue IS NULL THEN 'rejected_issue_date'
            WHEN word = 'pendiente' AND year(strict_issue) NOT IN (2025, 2026) THEN 'pending_other_year'
            WHEN word = 'pendiente' AND date_diff('day', strict_issue, DATE '2026-03-02') > 45 THEN 'overdue'
            WHEN word = 'pendiente' THEN 'pending_recent'
            WHEN word IN ('cobrada total', 'cobrada parcial') THEN
                CASE WHEN year(lenient_issue) IN (2025, 2026) AND days BETWEEN 0 AND 60 THEN 'collected_on_time'
                     WHEN year(lenient_issue) IN (2025, 2026) AND days > 60 THEN 'collected_late'
                     ELSE 'collected_unreported' END
            ELSE 'other_status' END AS outcome,
       status, count(*) AS invoices, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM parsed
GROUP BY ALL
