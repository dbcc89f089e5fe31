-- Stored statuses matching no status word exactly (ignoring case and accents) that would
-- match one without any spaces and punctuation.
WITH spellings AS (
    SELECT status, count(*) AS rows,
           lower(strip_accents(regexp_replace(status, '[[:space:][:punct:]]+', '', 'g'))) AS loose
    FROM invoices
    WHERE status IS NOT NULL
    GROUP BY status
)
SELECT status, rows,
       CASE loose WHEN 'pendiente' THEN 'PENDIENTE'
                  WHEN 'cobradatotal' THEN 'COBRADA TOTAL'
                  WHEN 'cobradaparcial' THEN 'COBRADA PARCIAL' END AS suggested_status
FROM spellings
WHERE loose IN ('pendiente', 'cobradatotal', 'cobradaparcial')
  AND lower(strip_accents(status)) NOT IN ('pendiente', 'cobrada total', 'cobrada parcial')
