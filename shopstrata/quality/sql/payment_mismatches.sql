-- Orders whose payments do not match their items.
SELECT order_id, billed, paid, (coalesce(paid, 0) - coalesce(billed, 0))::DECIMAL(20,2) AS difference,
       CASE WHEN billed IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payment'
            WHEN difference > 0.01 THEN 'overpaid' WHEN difference < -0.01 THEN 'underpaid' END AS issue
FROM (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(20,2) AS billed
    FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY order_id
)
FULL JOIN (
    SELECT order_id, sum(coalesce(payment_value, 0))::DECIMAL(20,2) AS paid
    FROM (SELECT DISTINCT * FROM raw_payments) GROUP BY order_id
) USING (order_id)
WHERE issue IS NOT NULL
