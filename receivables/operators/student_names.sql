-- Both display forms of each student name: NULL parts as 'None', or NULL when a part is NULL.
SELECT service_id,
       coalesce(last_name, 'None') || ', ' || coalesce(first_name, 'None') AS student_display,
       last_name || ', ' || first_name AS student_full
FROM services
