-- Assignment rows that cannot describe a staffing interval, with the first problem found.
SELECT a.service_id, a.started_on, a.ended_on,
       CASE WHEN s.service_id IS NULL THEN 'unknown_service'
            WHEN a.started_on IS NULL THEN 'no_start'
            ELSE 'ends_before_start' END AS problem
FROM assignments a
LEFT JOIN services s ON a.service_id = s.service_id
WHERE s.service_id IS NULL OR a.started_on IS NULL OR a.ended_on < a.started_on
