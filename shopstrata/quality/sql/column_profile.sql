-- Rows, nulls, distinct values and longest text of every raw column.
SELECT tabela, column_name, count(present) AS total, count(present) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       (max(length(cell)) FILTER (rule IS NULL OR try_cast(rule AS INT) IS NOT NULL))::INT AS max_length
FROM (SELECT 'raw_' || dataset AS tabela, unnest(names) AS column_name, unnest(rules) AS rule FROM ${declared_columns})
LEFT JOIN (SELECT *, true AS present FROM ${raw_cells}) USING (tabela, column_name)
GROUP BY tabela, column_name
