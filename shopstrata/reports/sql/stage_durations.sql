-- Mean, median and 90th percentile of hours per state and delivery stage.
WITH stages AS (
    SELECT customer_state AS estado, unnest(['approval', 'handover', 'transit']) AS stage,
           unnest([date_diff('microsecond', order_purchase_timestamp, order_approved_at),
                   date_diff('microsecond', order_approved_at, order_delivered_carrier_date),
                   date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date)
           ]) / 3.6e9 AS hours
    FROM (SELECT DISTINCT * FROM raw_orders JOIN raw_customers USING (customer_id))
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
)
SELECT estado, stage, count(*) AS qtd_pedidos, avg(hours) AS mean_hours,
       min(hours) FILTER (100 * place >= 50 * total) AS p50_hours,
       min(hours) FILTER (100 * place >= 90 * total) AS p90_hours
FROM (
    SELECT *, row_number() OVER (PARTITION BY estado, stage ORDER BY hours) AS place,
           count(*) OVER (PARTITION BY estado, stage) AS total
    FROM stages WHERE hours >= 0
)
GROUP BY estado, stage
