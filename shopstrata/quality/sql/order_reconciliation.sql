-- Orders against customer records, and what staging makes of them.
SELECT count(*) AS order_rows, (SELECT count(*) FROM raw_customers) AS customer_rows,
       count(DISTINCT order_id) AS order_ids, (SELECT count(DISTINCT customer_id) FROM raw_customers) AS customer_ids,
       count(DISTINCT order_id) = (SELECT count(DISTINCT customer_id) FROM raw_customers) AS counts_match,
       count(DISTINCT order_id) FILTER (order_purchase_timestamp IS NULL) AS no_purchase_time,
       count(DISTINCT order_id) FILTER (order_purchase_timestamp IS NOT NULL AND known IS NOT TRUE) AS no_customer,
       (SELECT count(*) FROM ${distinct_orders}) AS staged_orders,
       (SELECT count(*) FROM ${staged_orders}) AS staged_rows
FROM (SELECT *, customer_id IN (SELECT customer_id FROM raw_customers) AS known FROM raw_orders)
