-- Type names carried by two or more ids, with the ids in ascending order.
SELECT type_name, CAST(count(*) AS BIGINT) AS id_count, list(id ORDER BY id) AS ids
FROM device_types
GROUP BY type_name
HAVING count(*) > 1
