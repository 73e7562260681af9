-- Items of delivered orders with their category; repeated rows multiply.
SELECT categoria, price, data_compra
FROM raw_order_items JOIN ${product_categories} USING (product_id) JOIN ${staged_orders} USING (order_id)
WHERE status = 'delivered'
