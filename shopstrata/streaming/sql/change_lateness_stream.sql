-- Punctual and late changes per day.
SELECT updated_at::DATE AS dia, count(*) FILTER (punctual) AS on_time, count(*) FILTER (NOT punctual) AS late,
       count(*) FILTER (punctual AND NOT is_deleted AND order_status = 'delivered') AS delivered,
       count(*) FILTER (punctual AND NOT is_deleted AND order_status = 'canceled') AS canceled
FROM (SELECT DISTINCT *, received_at <= updated_at + INTERVAL 24 HOUR AS punctual FROM order_updates)
GROUP BY dia
