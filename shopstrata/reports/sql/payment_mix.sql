-- Transactions, value and share per payment type.
SELECT payment_type AS tipo_pagamento, count(*) AS qtd_transacoes, sum(payment_value)::DECIMAL(20,2) AS valor_total,
       (100 * count(*) / sum(count(*)) OVER ())::DECIMAL(30,10)::DECIMAL(5,2) AS percentual
FROM raw_payments GROUP BY payment_type
ORDER BY qtd_transacoes DESC, tipo_pagamento NULLS FIRST
