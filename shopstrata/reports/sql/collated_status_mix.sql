-- Staged rows per status when case and trailing spaces are ignored, in the join as well.
SELECT lower(rtrim(order_status, ' ')) AS status, count(*) AS qtd,
       (100 * qtd / sum(qtd) OVER ())::DECIMAL(30,10)::DECIMAL(5,2) AS percentual
FROM raw_orders o JOIN raw_customers c ON lower(rtrim(o.customer_id, ' ')) = lower(rtrim(c.customer_id, ' '))
WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
