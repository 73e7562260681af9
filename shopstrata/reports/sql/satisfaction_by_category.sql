-- Scores per category of the reviewed order.
SELECT categoria, count(*) AS total_avaliacoes, avg(score)::DECIMAL(30,10)::DECIMAL(5,2) AS nota_media,
       (100 * avg((score >= 4)::INT))::DECIMAL(30,10)::DECIMAL(5,2) AS pct_satisfeitos,
       (100 * avg((score <= 2)::INT))::DECIMAL(30,10)::DECIMAL(5,2) AS pct_insatisfeitos
FROM ${scored_reviews}
JOIN (
    SELECT DISTINCT order_id, categoria FROM raw_order_items JOIN ${product_categories} USING (product_id)
) USING (order_id)
GROUP BY categoria
