-- How the three text date columns are written: rows per (column, form).
WITH forms AS (
    SELECT 'issued_at' AS column_name, CASE WHEN issued_at IS NULL THEN 'null' WHEN issued_at = '' THEN 'empty' WHEN CASE WHEN regexp_full_match(issued_at, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(issued_at, '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(issued_at, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN 'strict' WHEN CASE WHEN year(try_strptime(regexp_extract(issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(issued_at, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END IS NOT NULL THEN 'lenient_only' ELSE 'unreadable' END AS form FROM invoices
    UNION ALL
    SELECT 'submitted_on', CASE WHEN submitted_on IS NULL THEN 'null' WHEN submitted_on = '' THEN 'empty' WHEN CASE WHEN regexp_full_match(submitted_on, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(submitted_on, '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(submitted_on, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN 'strict' WHEN CASE WHEN year(try_strptime(regexp_extract(submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(submitted_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END IS NOT NULL THEN 'lenient_only' ELSE 'unreadable' END FROM invoices
    UNION ALL
    SELECT 'paid_on', CASE WHEN paid_on IS NULL THEN 'null' WHEN paid_on = '' THEN 'empty' WHEN CASE WHEN regexp_full_match(paid_on, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(paid_on, '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(paid_on, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN 'strict' WHEN CASE WHEN year(try_strptime(regexp_extract(paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(regexp_extract(paid_on, '^[ \t\n\x0B\f\r]*(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) END IS NOT NULL THEN 'lenient_only' ELSE 'unreadable' END FROM invoices
)
SELECT column_name, form, count(*) AS rows FROM forms GROUP BY column_name, form
