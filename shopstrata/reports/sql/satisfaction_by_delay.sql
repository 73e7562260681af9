-- Scores per band of days after the promised day.
SELECT CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on_day'
            WHEN delay <= 7 THEN 'late_1_7' ELSE 'late_8_plus' END AS band,
       count(*) AS total_avaliacoes, avg(score)::DECIMAL(30,10)::DECIMAL(5,2) AS nota_media,
       (100 * avg((score >= 4)::INT))::DECIMAL(30,10)::DECIMAL(5,2) AS pct_satisfeitos,
       (100 * avg((score <= 2)::INT))::DECIMAL(30,10)::DECIMAL(5,2) AS pct_insatisfeitos
FROM ${scored_reviews}
JOIN (
    SELECT DISTINCT order_id, order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
    FROM raw_orders WHERE order_status = 'delivered'
) USING (order_id)
WHERE delay IS NOT NULL GROUP BY band
