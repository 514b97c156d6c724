WITH cards AS (
    SELECT loyalty_id, max(max(sold_at)) OVER ()::DATE AS as_of_date, max(sold_at)::DATE AS last_day,
           count(DISTINCT transaction_id) AS frequency, sum(qty * unit_price - discount)::DECIMAL(28, 4) AS monetary
    FROM pos_sales_lines WHERE loyalty_id IS NOT NULL GROUP BY loyalty_id
), scored AS (
    SELECT loyalty_id, (as_of_date - last_day)::INTEGER AS recency_days, frequency, monetary,
           ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, loyalty_id)::INTEGER AS r,
           ntile(5) OVER (ORDER BY frequency, loyalty_id)::INTEGER AS f,
           ntile(5) OVER (ORDER BY monetary NULLS FIRST, loyalty_id)::INTEGER AS m, as_of_date
    FROM cards
)
SELECT * EXCLUDE (as_of_date),
       CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN r <= 2 AND m >= 4 THEN 'At risk - high value'
            WHEN r >= 4 AND f <= 2 THEN 'New / promising' WHEN r <= 2 THEN 'Hibernating'
            ELSE 'Loyal / needs attention' END AS segment, as_of_date
FROM scored
