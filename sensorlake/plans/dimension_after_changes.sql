-- The dimension after applying every valid change set; the last set naming an id wins.
WITH rows AS (
    SELECT DISTINCT change_id, batch_id, changed_at, id, type_name FROM device_type_changes
),
bad_sets AS (
    SELECT batch_id FROM rows
    WHERE id IS NULL OR type_name IS NULL OR length(type_name) > 100
    UNION
    SELECT batch_id FROM rows WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) > 1
),
latest AS (
    SELECT id, arg_max(type_name, (changed_at, batch_id)) AS type_name
    FROM rows WHERE batch_id NOT IN (SELECT batch_id FROM bad_sets)
    GROUP BY id
)
SELECT coalesce(d.id, l.id) AS id, coalesce(l.type_name, d.type_name) AS type_name
FROM device_types AS d
FULL OUTER JOIN latest AS l ON d.id = l.id
