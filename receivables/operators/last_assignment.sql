-- Assignment history summary and days without an assistant at 2026-03-02 of each watched service.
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
    SELECT service_id, count(*) AS assignment_rows, max(ended_on) AS last_end, min(started_on) AS first_start
    FROM assignments
    GROUP BY service_id
)
SELECT w.service_id,
       coalesce(h.assignment_rows, 0) AS assignment_rows,
       h.last_end,
       h.first_start,
       strftime(coalesce(h.last_end, h.first_start), '%d-%m-%Y') AS last_end_label,
       CAST(date_diff('day', coalesce(h.last_end, w.activated_on), DATE '2026-03-02') AS BIGINT) AS gap_days
FROM watched w
LEFT JOIN history h ON w.service_id = h.service_id
