SELECT * FROM dim_order
