-- Distinct orders that each rule on their times applies to, and those that break it.
WITH rules(rule) AS (
    VALUES ('approved_before_purchase'), ('handed_over_before_approval'), ('delivered_before_handover'),
           ('promised_before_purchase'), ('delivered_without_date'), ('lost_but_delivered')
), judged AS (
    SELECT rule, CASE rule
        WHEN 'approved_before_purchase' THEN order_approved_at < order_purchase_timestamp
        WHEN 'handed_over_before_approval' THEN order_delivered_carrier_date < order_approved_at
        WHEN 'delivered_before_handover' THEN order_delivered_customer_date < order_delivered_carrier_date
        WHEN 'promised_before_purchase' THEN order_estimated_delivery_date::DATE < order_purchase_timestamp::DATE
        WHEN 'delivered_without_date' THEN if(order_status = 'delivered', order_delivered_customer_date IS NULL, NULL)
        ELSE if(order_status IN ('canceled', 'unavailable'), order_delivered_customer_date IS NOT NULL, NULL)
    END AS is_broken
    FROM rules LEFT JOIN (SELECT DISTINCT * FROM raw_orders) ON true
)
SELECT rule, count(is_broken) AS checked, count(*) FILTER (is_broken) AS broken,
       (100 * broken / nullif(checked, 0))::DECIMAL(30,10)::DECIMAL(5,2) AS broken_pct
FROM judged GROUP BY rule
