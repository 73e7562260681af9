-- Reviews that pass cleaning and the declared schema.
SELECT nullif(review_id, '') AS review_id, nullif(order_id, '') AS order_id, score AS review_score,
       created AS review_creation_date, answered AS review_answer_timestamp
FROM ${scored_reviews}
WHERE coalesce(length(review_id), 0) <= 100 AND coalesce(length(order_id), 0) <= 100
  AND (coalesce(created_text, '') = '' OR created IS NOT NULL)
  AND (coalesce(answered_text, '') = '' OR answered IS NOT NULL)
