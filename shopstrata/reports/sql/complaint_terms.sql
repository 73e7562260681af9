-- Reviews, mean score and dissatisfied share per word and two-word phrase of the comments.
WITH scored AS MATERIALIZED (
    SELECT row_number() OVER () AS review, regexp_extract(review_score, '[1-5]') AS digit,
           [review_comment_title, review_comment_message] AS fields
    FROM raw_reviews WHERE regexp_full_match(review_score, '[[:space:]]*\+?0*[1-5][[:space:]]*')
), runs AS (
    SELECT review, digit, unnest(regexp_extract_all(nfc_normalize(lower(field)), '\pL+(?: +\pL+)*')) AS run
    FROM (SELECT review, digit, unnest(fields) AS field FROM scored)
), terms AS (
    SELECT DISTINCT review, digit::INT AS score,
           unnest(words || [words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))]) AS term
    FROM (SELECT *, regexp_split_to_array(run, ' +') AS words FROM runs)
)
SELECT term, count(*) AS total_avaliacoes, avg(score)::DECIMAL(30,10)::DECIMAL(5,2) AS nota_media,
       count(*) FILTER (score <= 2) AS insatisfeitos,
       (100 * insatisfeitos / total_avaliacoes)::DECIMAL(30,10)::DECIMAL(5,2) AS pct_insatisfeitos
FROM terms GROUP BY term
