SELECT DISTINCT * EXCLUDE (received_at) FROM order_lines
