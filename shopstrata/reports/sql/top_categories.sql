-- The ten categories with most delivered items.
SELECT * FROM ${category_sales} ORDER BY qtd_vendida DESC, categoria LIMIT 10
