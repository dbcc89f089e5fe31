-- Stays of invoices in one status up to 2026-03-02 11:00:00, by the status that follows.
WITH words AS (
    SELECT invoice_key, changed_at,
           CASE WHEN lower(strip_accents(status)) IN ('pendiente', 'en proceso', 'rechazada', 'anulada', 'cobrada total', 'cobrada parcial')
                THEN upper(strip_accents(status)) ELSE 'other' END AS word
    FROM invoice_status_history WHERE changed_at <= TIMESTAMP '2026-03-02 11:00:00'
), changes AS (
    SELECT invoice_key, changed_at, CASE WHEN bool_or(word = 'PENDIENTE') THEN 'PENDIENTE' ELSE min(word) END AS word
    FROM words GROUP BY invoice_key, changed_at
), starts AS (
    SELECT * FROM changes
    QUALIFY lag(word) OVER (PARTITION BY invoice_key ORDER BY changed_at) IS DISTINCT FROM word
), stays AS (
    SELECT word, lead(word) OVER w AS next_word,
           date_diff('microsecond', changed_at, coalesce(lead(changed_at) OVER w, TIMESTAMP '2026-03-02 11:00:00')) / 86400000000 AS days
    FROM starts WINDOW w AS (PARTITION BY invoice_key ORDER BY changed_at)
)
SELECT word AS status, next_word AS next_status, count(*) AS stays, avg(days) AS avg_days, max(days) AS max_days
FROM stays GROUP BY ALL
