-- Card payments per number of installments.
SELECT payment_installments AS installments, count(*) AS qtd_transacoes,
       sum(payment_value)::DECIMAL(20,2) AS valor_total,
       avg(payment_value)::DECIMAL(30,10)::DECIMAL(10,2) AS valor_medio,
       (100 * qtd_transacoes / sum(qtd_transacoes) OVER ())::DECIMAL(30,10)::DECIMAL(5,2) AS percentual,
       (100 * valor_total / nullif(sum(valor_total) OVER (), 0))::DECIMAL(30,10)::DECIMAL(18,2) AS value_pct
FROM raw_payments WHERE payment_type = 'credit_card' GROUP BY installments
