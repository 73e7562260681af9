-- Each file's header against its declared columns.
WITH headers AS (
    SELECT dataset, file_name, coalesce(max(line) FILTER (line_no = 1), '') AS header,
           nullif(regexp_replace(header, '^\x{FEFF}|\r$', '', 'g'), '') AS record
    FROM csv_lines GROUP BY dataset, file_name
)
SELECT dataset, file_name, starts_with(header, chr(65279)) AS has_bom, found = names AS header_ok,
       list_filter(names, lambda name: NOT list_contains(found, name)) AS missing,
       list_filter(found, lambda name: NOT list_contains(names, name)) AS unexpected
FROM (SELECT *, coalesce(${csv_fields}, []) AS found FROM headers) JOIN ${declared_columns} USING (dataset)
