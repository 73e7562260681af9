-- All sellers ranked by revenue, with share and cumulative share.
SELECT *, row_number() OVER w AS seller_rank,
       100 * receita_total::DOUBLE / nullif(sum(receita_total) OVER (), 0) AS share_pct,
       100 * (sum(receita_total) OVER w)::DOUBLE / nullif(sum(receita_total) OVER (), 0) AS cumulative_pct
FROM (
    SELECT seller_id, coalesce(sum(price), 0)::DECIMAL(20,2) AS receita_total
    FROM raw_order_items JOIN raw_sellers USING (seller_id) GROUP BY seller_id
)
WINDOW w AS (ORDER BY receita_total DESC, seller_id)
