-- Orders, spending, recency and quintile scores per person.
WITH persons AS (
    SELECT cliente_id, count(DISTINCT order_id) AS qtd_pedidos,
           coalesce(sum(payment_value), 0)::DECIMAL(20,2) AS spent, max(data_compra)::DATE AS last_day
    FROM ${distinct_orders} LEFT JOIN (SELECT DISTINCT * FROM raw_payments) USING (order_id)
    WHERE cliente_id IS NOT NULL AND status NOT IN ('canceled', 'unavailable') GROUP BY cliente_id
)
SELECT cliente_id, qtd_pedidos, spent, (max(last_day) OVER () - last_day)::INT AS recency_days,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS spend_score,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT AS recency_score
FROM persons
