-- Reviews with a valid score; a time that is not real becomes null beside its text.
SELECT *,
       CASE WHEN strftime(try_cast(created_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = created_text
            THEN try_cast(created_text AS TIMESTAMP) END AS created,
       CASE WHEN strftime(try_cast(answered_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = answered_text
            THEN try_cast(answered_text AS TIMESTAMP) END AS answered
FROM (
    SELECT review_id, order_id, try_cast(regexp_extract(review_score, '[1-5]') AS INT) AS score,
           left(review_creation_date, 19) AS created_text, left(review_answer_timestamp, 19) AS answered_text
    FROM raw_reviews
    WHERE regexp_full_match(review_score, '[[:space:]]*\+?0*[1-5][[:space:]]*')
)
