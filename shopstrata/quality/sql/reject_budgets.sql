-- Records and rejects of every file.
SELECT dataset, file_name, count(line_no) AS records, count(reason) AS rejects, count(reason) <= 10 AS within_budget,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line
FROM (SELECT DISTINCT dataset, file_name FROM csv_lines JOIN ${declared_columns} USING (dataset)
      WHERE rules IS NOT NULL)
LEFT JOIN ${judged_lines} USING (dataset, file_name)
GROUP BY dataset, file_name
