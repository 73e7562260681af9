-- Accepted reviews and their share per score.
SELECT review_score AS nota, count(*) AS qtd_avaliacoes,
       (100 * qtd_avaliacoes / sum(qtd_avaliacoes) OVER ())::DECIMAL(30,10)::DECIMAL(5,2) AS percentual
FROM ${accepted_reviews} GROUP BY nota ORDER BY nota DESC
