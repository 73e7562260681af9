-- The payment mix over distinct payments.
SELECT payment_type AS tipo_pagamento, count(*) AS qtd_transacoes, sum(payment_value)::DECIMAL(20,2) AS valor_total,
       (100 * qtd_transacoes / sum(qtd_transacoes) OVER ())::DECIMAL(30,10)::DECIMAL(5,2) AS percentual
FROM (SELECT DISTINCT * FROM raw_payments) GROUP BY payment_type
