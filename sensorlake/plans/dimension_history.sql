-- Every name an id carried, with the period in which it did; accepted change sets only.
WITH rows AS (
    SELECT DISTINCT change_id, batch_id, changed_at, id, type_name FROM device_type_changes
),
bad_sets AS (
    SELECT batch_id FROM rows
    WHERE id IS NULL OR type_name IS NULL OR length(type_name) > 100
    UNION
    SELECT batch_id FROM rows WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) > 1
),
named AS (
    SELECT id, type_name, NULL::TIMESTAMPTZ AS valid_from FROM device_types
    UNION ALL
    SELECT id, arg_max(type_name, batch_id), changed_at
    FROM rows WHERE batch_id NOT IN (SELECT batch_id FROM bad_sets)
    GROUP BY id, changed_at
),
compared AS (
    SELECT *, row_number() OVER ids AS nth, lag(type_name) OVER ids AS earlier
    FROM named WINDOW ids AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT id, type_name, timezone('UTC', valid_from) AS valid_from,
       timezone('UTC', lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)) AS valid_to
FROM compared WHERE nth = 1 OR type_name <> earlier
