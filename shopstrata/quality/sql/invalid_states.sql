-- States that are not listed, with the listed one that they evidently mean.
SELECT tabela, column_name, value, qtd, state_code AS repair
FROM ${code_counts} LEFT JOIN state_regions ON state_code = upper(trim(value, ' '))
WHERE ends_with(column_name, '_state') AND value NOT IN (SELECT state_code FROM state_regions)
