-- Every product row with its English, source or fallback category.
SELECT product_id, coalesce(product_category_name_english, product_category_name, 'sem_categoria') AS categoria
FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name)
