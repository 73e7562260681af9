-- Values that differ from a commoner one only in case or trailing spaces.
SELECT *, first_value(value) OVER (
    PARTITION BY tabela, column_name, lower(rtrim(value, ' ')) ORDER BY qtd DESC, value
) AS usual_value
FROM ${code_counts} QUALIFY value <> usual_value
