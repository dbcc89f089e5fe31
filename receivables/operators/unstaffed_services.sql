-- Active non-therapy services without an assistant, held by a known student other than 522,
-- more than 60 days since the last assignment ended (or activation) at 2026-03-02.
WITH watched AS (
    SELECT *
    FROM services
    WHERE service_type IS NOT NULL
      AND lower(strip_accents(service_type)) <> 'terapias'
      AND assistant_id IS NULL
      AND state = 1
      AND student_id IS NOT NULL
      AND student_id <> 522
), history AS (
    SELECT service_id, max(ended_on) AS last_end, min(started_on) AS first_start
    FROM assignments
    GROUP BY service_id
)
SELECT w.service_id,
       w.last_name || ', ' || w.first_name AS student,
       strftime(coalesce(h.last_end, h.first_start), '%d-%m-%Y') AS last_end_label,
       CAST(date_diff('day', coalesce(h.last_end, w.activated_on), DATE '2026-03-02') AS BIGINT) AS gap_days
FROM watched w
LEFT JOIN history h ON w.service_id = h.service_id
WHERE date_diff('day', coalesce(h.last_end, w.activated_on), DATE '2026-03-02') > 60
ORDER BY gap_days, w.service_id
