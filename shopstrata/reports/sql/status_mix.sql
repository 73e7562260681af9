-- Staged rows and their share per status.
SELECT status, count(*) AS qtd, (100 * qtd / sum(qtd) OVER ())::DECIMAL(30,10)::DECIMAL(5,2) AS percentual
FROM ${staged_orders} GROUP BY status ORDER BY qtd DESC, status NULLS FIRST
