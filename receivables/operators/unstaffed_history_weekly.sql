-- Unstaffed services and largest gap at 11:00 on every Monday from 2025-01-06 to 2026-06-29, by brute force.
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
), weeks AS (SELECT DATE '2025-01-06' + CAST(7 * w AS INTEGER) AS monday FROM range(0, 78) t(w)), gaps AS (
    SELECT coalesce(h.last_end, w.activated_on) AS since FROM watched w LEFT JOIN history h ON w.service_id = h.service_id
)
SELECT CAST(w.monday AS TIMESTAMP) + INTERVAL 11 HOUR AS as_of,
       count(g.since) AS unstaffed,
       max(date_diff('day', g.since, w.monday)) AS max_gap_days
FROM weeks w
LEFT JOIN gaps g ON date_diff('day', g.since, w.monday) > 60
GROUP BY w.monday
