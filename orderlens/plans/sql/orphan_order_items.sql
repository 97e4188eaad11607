SELECT order_id, order_item_id, product_id, seller_id,
  CASE WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM clean_orders_d WHERE order_id IS NOT NULL) THEN 'unknown_order'
       WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL) THEN 'unknown_product'
       ELSE 'unknown_seller' END AS reason
FROM item_lines
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM clean_orders_d WHERE order_id IS NOT NULL)
   OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
   OR seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM dim_seller WHERE seller_id IS NOT NULL)
