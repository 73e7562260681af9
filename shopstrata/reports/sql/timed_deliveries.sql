-- Staged rows that were delivered after their day of purchase.
SELECT * FROM ${staged_orders} WHERE status = 'delivered' AND dias_entrega > 0
