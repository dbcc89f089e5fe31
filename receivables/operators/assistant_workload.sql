-- Per current assistant: services held, active services, distinct students and open assignment rows.
WITH open_rows AS (
    SELECT service_id, count(*) AS n FROM assignments
    WHERE ended_on IS NULL AND started_on IS NOT NULL GROUP BY service_id
)
SELECT s.assistant_id,
       count(*) AS services,
       count(*) FILTER (WHERE s.state = 1) AS active_services,
       count(DISTINCT s.student_id) AS students,
       CAST(coalesce(sum(o.n), 0) AS BIGINT) AS open_assignments
FROM services s
LEFT JOIN open_rows o ON s.service_id = o.service_id
WHERE s.assistant_id IS NOT NULL
GROUP BY s.assistant_id
