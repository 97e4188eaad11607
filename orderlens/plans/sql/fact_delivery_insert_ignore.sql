SELECT * FROM fact_order_delivery
