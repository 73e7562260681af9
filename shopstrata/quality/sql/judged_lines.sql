-- The data lines of the line-based exports, with their fields and the reason for rejecting them.
WITH split AS (
    SELECT dataset, file_name, line_no, record AS line, rules, ${csv_fields} AS fields
    FROM (SELECT *, regexp_replace(line, '\r$', '') AS record FROM csv_lines) JOIN ${declared_columns} USING (dataset)
    WHERE line_no > 1 AND record <> '' AND rules IS NOT NULL
), faults AS (
    SELECT dataset, file_name, line_no, bool_or(length(field) > try_cast(rule AS INT)) AS too_long,
           bool_or(NOT coalesce(CASE rule
               WHEN 'int' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INT) IS NOT NULL
               WHEN 'money' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
                                 AND abs(try_cast(field AS DECIMAL(38,2))) < 1e8
               WHEN 'degrees' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
                                   AND abs(try_cast(field AS DECIMAL(38,10))) < 100000
               WHEN 'time' THEN strftime(try_cast(field AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = field
               ELSE true END, false)) AS bad_value
    FROM (SELECT *, unnest(fields) AS field, unnest(rules) AS rule FROM split)
    WHERE field <> '' GROUP BY ALL
)
SELECT dataset, file_name, line_no, line, list_transform(fields, lambda field: nullif(field, '')) AS fields,
       CASE WHEN len(split.fields) IS DISTINCT FROM len(rules) THEN 'malformed'
            WHEN bad_value THEN 'bad_value' WHEN too_long THEN 'too_long' END AS reason
FROM split LEFT JOIN faults USING (dataset, file_name, line_no)
