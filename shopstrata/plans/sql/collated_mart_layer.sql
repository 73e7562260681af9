-- Every row of the published answers, with folded tables standing in for the raw ones.
WITH raw_orders AS (
    SELECT lower(rtrim(COLUMNS('_id|_status'), ' ')), COLUMNS('_timestamp|_date') FROM main.raw_orders
), raw_customers AS (SELECT lower(rtrim(COLUMNS(*), ' ')) FROM main.raw_customers),
raw_order_items AS (SELECT lower(rtrim(COLUMNS('(order|product|seller)_id'), ' ')), price FROM main.raw_order_items),
raw_payments AS (SELECT lower(rtrim(payment_type, ' ')) AS payment_type, payment_value FROM main.raw_payments),
raw_products AS (SELECT lower(rtrim(COLUMNS('_id|_category'), ' ')) FROM main.raw_products),
raw_category_translation AS (SELECT lower(rtrim(COLUMNS(*), ' ')) FROM main.raw_category_translation),
raw_sellers AS (SELECT lower(rtrim(COLUMNS(*), ' ')) FROM main.raw_sellers)
SELECT mart, label, qtd::BIGINT AS qtd, amount::DECIMAL(20,2) AS amount, pct::DECIMAL(6,2) AS pct
FROM (
    SELECT 'q01_payment_mix', tipo_pagamento, qtd_transacoes, valor_total, percentual FROM ${payment_mix}
    UNION ALL SELECT 'q02_repeat_rate', NULL, total_clientes, NULL, taxa_recompra_pct FROM ${repeat_rate}
    UNION ALL SELECT 'q03_top_states', estado, qtd_clientes, NULL, percentual FROM ${top_states}
    UNION ALL SELECT 'q04_top_months', ano_mes, qtd_pedidos, NULL, NULL FROM ${top_months}
    UNION ALL SELECT 'q05_top_categories', categoria, qtd_vendida, receita_total, percentual FROM ${top_categories}
    UNION ALL SELECT 'q06_mom_growth', ano_mes, pedidos, NULL, crescimento_mom_pct FROM ${monthly_growth}
    UNION ALL SELECT 'q07_delivery_time', estado, qtd_pedidos_entregues, media_dias_entrega, NULL FROM ${delivery_time}
    UNION ALL SELECT 'q08_status_mix', status, qtd, NULL, percentual FROM ${status_mix}
    UNION ALL SELECT 'q09_top_sellers', seller_id, qtd_itens_vendidos, receita_total, NULL FROM ${top_sellers}
    UNION ALL SELECT 'q10a_score_distribution', nota::TEXT, qtd_avaliacoes, NULL, percentual FROM ${score_distribution}
    UNION ALL SELECT 'q10b_satisfaction', NULL, total_avaliacoes, nota_media, pct_satisfeitos FROM ${satisfaction}
) answers(mart, label, qtd, amount, pct)
