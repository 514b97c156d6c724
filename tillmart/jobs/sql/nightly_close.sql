-- uses: pos_reconciliation arrival_completeness
SELECT business_date, status, count(*) AS store_days, sum(pos_net_amount)::DECIMAL(18, 2) AS pos_net,
       sum(wh_net_amount)::DECIMAL(18, 2) AS wh_net, ready AS files_arrived,
       ready AND business_date NOT IN (SELECT business_date FROM pos_reconciliation WHERE status <> 'OK') AS closed
FROM pos_reconciliation JOIN arrival_completeness USING (business_date) GROUP BY business_date, status, ready
