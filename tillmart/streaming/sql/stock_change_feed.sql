-- uses: stage_inventory
WITH versions AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS version_date
    FROM (SELECT DISTINCT snapshot_date FROM stage_inventory)
), earlier AS (
    SELECT version_date, store_id, sku, opening_qty AS old_qty, true AS was_there
    FROM stage_inventory JOIN versions USING (snapshot_date) WHERE version_date IS NOT NULL
), later AS (
    SELECT snapshot_date AS version_date, store_id, sku, opening_qty AS new_qty, true AS is_there FROM stage_inventory
), changed AS (
    SELECT *, coalesce(was_there AND is_there, false) AS is_update
    FROM earlier FULL JOIN later USING (version_date, store_id, sku)
    WHERE was_there IS NULL OR is_there IS NULL OR old_qty IS DISTINCT FROM new_qty
)
SELECT version_date, store_id, sku, 'DELETE' AS action, is_update, old_qty AS qty FROM changed WHERE was_there
UNION ALL
SELECT version_date, store_id, sku, 'INSERT', is_update, new_qty FROM changed WHERE is_there
