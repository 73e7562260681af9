-- The values of the dimension tables that exceed their limit.
SELECT tabela, column_name, cell AS bad_value, length(cell)::INT AS value_length, try_cast(rule AS INT) AS max_length
FROM (
    SELECT 'raw_' || dataset AS tabela, unnest(names) AS column_name, unnest(rules) AS rule FROM ${declared_columns}
    WHERE dataset IN ('customers', 'sellers', 'geolocation', 'products')
)
JOIN ${raw_cells} USING (tabela, column_name)
WHERE value_length > max_length
