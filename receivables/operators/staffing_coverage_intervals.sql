-- Maximal covered periods per service from its usable assignments (open ones run forever).
WITH usable AS (
    SELECT a.service_id, a.started_on, coalesce(a.ended_on, DATE '9999-12-31') AS end_on
    FROM assignments a
    WHERE a.service_id IN (SELECT service_id FROM services)
      AND a.started_on IS NOT NULL AND (a.ended_on IS NULL OR a.ended_on >= a.started_on)
), covers AS (
    SELECT service_id, started_on, end_on, count(*) AS repeats FROM usable GROUP BY service_id, started_on, end_on
), marked AS (
    SELECT *, max(end_on) OVER (PARTITION BY service_id ORDER BY started_on, end_on
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM covers
), numbered AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR date_diff('day', reach, started_on) > 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY service_id ORDER BY started_on, end_on ROWS UNBOUNDED PRECEDING) AS period
    FROM marked
)
SELECT service_id, min(started_on) AS covered_from,
       CASE WHEN max(end_on) = DATE '9999-12-31' THEN NULL ELSE max(end_on) END AS covered_to,
       sum(repeats) AS assignment_rows
FROM numbered
GROUP BY service_id, period
