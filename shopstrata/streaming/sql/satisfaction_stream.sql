-- Mean score and score bands per month of creation.
SELECT strftime(created, '%Y-%m') AS ano_mes, count(*) AS total_avaliacoes,
       avg(score)::DECIMAL(30,10)::DECIMAL(5,2) AS nota_media, count(*) FILTER (score >= 4) AS satisfeitos,
       count(*) FILTER (score = 3) AS neutros, count(*) FILTER (score <= 2) AS insatisfeitos
FROM ${scored_reviews} GROUP BY ano_mes
