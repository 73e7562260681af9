-- Each purchase of a known customer once, with its month.
SELECT DISTINCT *, strftime(data_compra, '%Y-%m') AS ano_mes FROM ${staged_orders}
