-- uses: touchpoint_fact
SELECT channel_code,
       CASE WHEN channel_code IN ('paid_search', 'paid_social') THEN 'Paid media' WHEN channel_code = 'email' THEN 'Owned'
            WHEN channel_code IN ('organic', 'direct') THEN 'Earned' WHEN channel_code = 'unattributed' THEN 'Unknown'
       END AS channel_group,
       channel_group = 'Paid media' AS is_paid, count(*) AS touches, count(DISTINCT customer_id) AS customers
FROM touchpoint_fact GROUP BY channel_code
