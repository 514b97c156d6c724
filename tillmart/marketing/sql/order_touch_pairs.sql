-- uses: sales_lines_unioned touchpoint_fact
WITH paying AS (
    SELECT transaction_id AS order_id, min(customer_id) AS customer_id, min(sold_at) AS ordered_at,
           sum(quantity * unit_price - discount_amount) AS net
    FROM sales_lines_unioned WHERE sales_channel = 'ONLINE' GROUP BY transaction_id HAVING net > 0
)
SELECT order_id, o.customer_id, ordered_at, net::DECIMAL(14, 2) AS order_net, touchpoint_id, touched_at,
       coalesce(channel_code, 'unattributed') AS channel, campaign_id,
       (date_diff('minute', touched_at, ordered_at) / 60)::DECIMAL(12, 6) AS hours_before_order
FROM paying o LEFT JOIN touchpoint_fact t
  ON t.customer_id = o.customer_id AND touched_at < ordered_at AND touched_at >= ordered_at - INTERVAL 7 DAY
