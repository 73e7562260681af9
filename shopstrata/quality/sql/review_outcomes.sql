-- Raw reviews by the first reason for dropping them: each count is what one more rule takes away.
WITH survivors AS (
    SELECT count(*) AS given, count(*) FILTER (regexp_matches(review_score, '[^[:space:]]')) AS filled,
           count(*) FILTER (regexp_full_match(review_score, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')) AS whole,
           (SELECT count(*) FROM ${scored_reviews}) AS scored,
           (SELECT count(*) FROM ${scored_reviews}
            WHERE coalesce(length(review_id), 0) <= 100 AND coalesce(length(order_id), 0) <= 100) AS fitting,
           (SELECT count(*) FROM ${accepted_reviews}) AS kept
    FROM raw_reviews
)
UNPIVOT (
    SELECT given - filled AS missing_score, filled - whole AS not_integer, whole - scored AS out_of_range,
           scored - fitting AS id_too_long, fitting - kept AS bad_date, kept
    FROM survivors
) ON COLUMNS(*) INTO NAME outcome VALUE qtd
