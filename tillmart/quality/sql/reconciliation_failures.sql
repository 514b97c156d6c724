-- uses: pos_reconciliation
SELECT * FROM pos_reconciliation WHERE status <> 'OK'
