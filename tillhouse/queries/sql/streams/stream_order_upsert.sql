SELECT * FROM stage_orders
