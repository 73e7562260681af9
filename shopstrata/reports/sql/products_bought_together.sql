-- Each product's five commonest partners.
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE product_id IS NOT NULL)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, partner_id))::INT
           AS partner_rank,
       partner_id, shared_orders, (100 * shared_orders / orders)::DECIMAL(30,10)::DECIMAL(5,2) AS confidence_pct
FROM (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS shared_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
)
JOIN (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id) USING (product_id)
QUALIFY partner_rank <= 5
