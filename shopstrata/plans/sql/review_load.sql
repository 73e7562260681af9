-- The accepted reviews, or none if more than 1000 were rejected.
SELECT * FROM ${accepted_reviews}
WHERE (SELECT count(*) FROM ${scored_reviews}) - (SELECT count(*) FROM ${accepted_reviews}) <= 1000
