-- Services the staffing report watches.
WITH watched AS (
    SELECT *
    FROM services
    WHERE service_type IS NOT NULL
      AND lower(strip_accents(service_type)) <> 'terapias'
      AND assistant_id IS NULL
      AND state = 1
      AND student_id IS NOT NULL
      AND student_id <> 522
)
SELECT service_id, student_id, service_type, activated_on FROM watched
