-- The columns of each export in file order. A rule is a text limit or the name of a type.
SELECT * FROM (VALUES
    ('customers', ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state'],
     ['50', '50', '10', '100', '5']),
    ('orders', ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
                'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date'],
     ['50', '50', '30', 'time', 'time', 'time', 'time', 'time']),
    ('order_items', ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price',
                     'freight_value'],
     ['50', 'int', '50', '50', 'time', 'money', 'money']),
    ('payments', ['order_id', 'payment_sequential', 'payment_type', 'payment_installments', 'payment_value'],
     ['50', 'int', '30', 'int', 'money']),
    ('products', ['product_id', 'product_category_name', 'product_name_lenght', 'product_description_lenght',
                  'product_photos_qty', 'product_weight_g', 'product_length_cm', 'product_height_cm',
                  'product_width_cm'],
     ['50', '100', 'int', 'int', 'int', 'int', 'int', 'int', 'int']),
    ('sellers', ['seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state'], ['50', '10', '100', '5']),
    ('geolocation', ['geolocation_zip_code_prefix', 'geolocation_lat', 'geolocation_lng', 'geolocation_city',
                     'geolocation_state'],
     ['10', 'degrees', 'degrees', '100', '5']),
    ('category_translation', ['product_category_name', 'product_category_name_english'], ['100', '100']),
    ('reviews', ['review_id', 'order_id', 'review_score', 'review_comment_title', 'review_comment_message',
                 'review_creation_date', 'review_answer_timestamp'], NULL)
) AS declared(dataset, names, rules)
