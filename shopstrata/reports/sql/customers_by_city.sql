-- Persons per city, ignoring case and trailing spaces.
SELECT lower(rtrim(customer_state, ' ')) AS estado, lower(rtrim(customer_city, ' ')) AS cidade,
       count(DISTINCT customer_unique_id) AS qtd_clientes, count(DISTINCT [customer_state, customer_city]) AS spellings
FROM raw_customers GROUP BY ALL
