-- Delivered orders with a bad review within 30 days.
SELECT order_id, order_delivered_customer_date AS data_entrega,
       min(answered) AS first_answer, min(score) AS lowest_score
FROM raw_orders JOIN ${scored_reviews} USING (order_id)
WHERE order_status = 'delivered' AND score <= 2
  AND answered BETWEEN order_delivered_customer_date AND order_delivered_customer_date + INTERVAL 720 HOUR
GROUP BY ALL
