-- Mean score and score bands over all accepted reviews.
SELECT count(*) AS total_avaliacoes, avg(review_score)::DECIMAL(30,10)::DECIMAL(5,2) AS nota_media,
       sum((review_score IN (4, 5))::INT)::BIGINT AS satisfeitos, sum((review_score = 3)::INT)::BIGINT AS neutros,
       sum((review_score IN (1, 2))::INT)::BIGINT AS insatisfeitos,
       (100 * satisfeitos / total_avaliacoes)::DECIMAL(30,10)::DECIMAL(5,2) AS pct_satisfeitos,
       (100 * insatisfeitos / total_avaliacoes)::DECIMAL(30,10)::DECIMAL(5,2) AS pct_insatisfeitos
FROM ${accepted_reviews}
