-- Each converting or failed journey with its channels in order.
-- uses: order_touch_pairs touchpoint_fact
SELECT true AS converted, list(channel ORDER BY touched_at, touchpoint_id) AS channels, min(order_net) AS order_net
FROM order_touch_pairs WHERE touchpoint_id IS NOT NULL GROUP BY order_id
UNION ALL
SELECT false, list(channel_code ORDER BY touched_at, touchpoint_id), NULL
FROM touchpoint_fact ANTI JOIN order_touch_pairs USING (touchpoint_id)
WHERE touched_at IS NOT NULL GROUP BY customer_id
