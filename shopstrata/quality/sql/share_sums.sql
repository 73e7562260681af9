-- Whether the shares of each distribution make 100.
SELECT mart, group_count, total::DECIMAL(12,2) AS share_sum, (0.005 * group_count)::DECIMAL(12,3) AS allowed_gap,
       coalesce(abs(total - 100) <= allowed_gap, true) AS passed
FROM (
    SELECT 'q01_payment_mix' AS mart, count(*) AS group_count, sum(percentual) AS total FROM ${payment_mix}
    UNION ALL SELECT 'q03_top_states', count(*), sum(percentual) FROM ${active_states}
    UNION ALL SELECT 'q05_top_categories', count(*), sum(percentual) FROM ${category_sales}
    UNION ALL SELECT 'q08_status_mix', count(*), sum(percentual) FROM ${status_mix}
    UNION ALL SELECT 'q10a_score_distribution', count(*), sum(percentual) FROM ${score_distribution}
)
