-- The registered staging tables with their widths and row counts.
SELECT 'staging.orders_clientes' AS tabela, 9 AS column_count, count(*) AS total FROM ${staged_orders}
UNION ALL SELECT 'staging.products_categoria', 2, count(*) FROM ${product_categories}
