-- Frequent sets of categories, by growing the sets of every basket one category at a time.
WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, categoria FROM raw_order_items JOIN ${product_categories} USING (product_id)
), grown AS (
    SELECT order_id, [categoria] AS categories, count(*) OVER (PARTITION BY categoria) AS support FROM baskets
    UNION ALL
    SELECT order_id, list_append(categories, categoria), count(*) OVER (PARTITION BY categories, categoria)
    FROM grown JOIN baskets USING (order_id) WHERE categoria > categories[-1] AND support >= 3
)
SELECT DISTINCT categories, len(categories)::INT AS set_size, support FROM grown
WHERE set_size > 1 AND support >= 3 AND 5000 * support >= (SELECT count(DISTINCT order_id) FROM baskets)
