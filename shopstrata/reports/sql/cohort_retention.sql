-- Persons of each monthly cohort who buy in each later month.
WITH placed AS (
    SELECT *, min(data_compra) OVER (PARTITION BY cliente_id) AS joined
    FROM ${distinct_orders} WHERE cliente_id IS NOT NULL
), sizes AS (
    SELECT strftime(joined, '%Y-%m') AS cohort, count(DISTINCT cliente_id) AS cohort_size FROM placed GROUP BY ALL
), cells AS (
    SELECT strftime(joined, '%Y-%m') AS cohort, date_diff('month', joined, data_compra)::INT AS months_since,
           count(DISTINCT cliente_id) AS active_customers
    FROM placed GROUP BY ALL
)
SELECT cohort, months_since, cohort_size, active_customers,
       (100 * active_customers / cohort_size)::DECIMAL(30,10)::DECIMAL(5,2) AS retention_pct
FROM cells JOIN sizes USING (cohort)
