-- Services whose current-assistant field disagrees with their open assignments.
WITH open_rows AS (
    SELECT service_id, count(*) AS n FROM assignments
    WHERE ended_on IS NULL AND started_on IS NOT NULL GROUP BY service_id
)
SELECT s.service_id, s.assistant_id, coalesce(o.n, 0) AS open_assignments,
       CASE WHEN s.assistant_id IS NULL THEN 'open_without_assistant' ELSE 'assistant_without_open' END AS conflict
FROM services s
LEFT JOIN open_rows o ON s.service_id = o.service_id
WHERE (s.assistant_id IS NULL AND coalesce(o.n, 0) > 0) OR (s.assistant_id IS NOT NULL AND coalesce(o.n, 0) = 0)
