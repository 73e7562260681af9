-- Row count and checksum of each published answer.
SELECT mart, total, coalesce(checksum, 0)::BIGINT AS checksum
FROM (
    SELECT 'q01_payment_mix' AS mart, count(*) AS total, sum(qtd_transacoes) AS checksum FROM ${payment_mix}
    UNION ALL SELECT 'q02_repeat_rate', count(*), sum(total_clientes) FROM ${repeat_rate}
    UNION ALL SELECT 'q03_top_states', count(*), sum(qtd_clientes) FROM ${top_states}
    UNION ALL SELECT 'q04_top_months', count(*), sum(qtd_pedidos) FROM ${top_months}
    UNION ALL SELECT 'q05_top_categories', count(*), sum(qtd_vendida) FROM ${top_categories}
    UNION ALL SELECT 'q06_mom_growth', count(*), sum(pedidos) FROM ${monthly_growth}
    UNION ALL SELECT 'q07_delivery_time', count(*), sum(qtd_pedidos_entregues) FROM ${delivery_time}
    UNION ALL SELECT 'q08_status_mix', count(*), sum(qtd) FROM ${status_mix}
    UNION ALL SELECT 'q09_top_sellers', count(*), sum(qtd_itens_vendidos) FROM ${top_sellers}
    UNION ALL SELECT 'q10a_score_distribution', count(*), sum(qtd_avaliacoes) FROM ${score_distribution}
    UNION ALL SELECT 'q10b_satisfaction', count(*), sum(total_avaliacoes) FROM ${satisfaction}
)
