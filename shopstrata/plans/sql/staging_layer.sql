-- Row counts of the two staging tables.
SELECT 'orders_clientes' AS tabela, count(*) AS total FROM ${staged_orders}
UNION ALL SELECT 'products_categoria', count(*) FROM ${product_categories}
