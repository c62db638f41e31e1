-- Every archive row with the type name of its id (NULL when missing or unmatched).
SELECT timezone('UTC', r.event_time) AS event_time, r.type_id, d.type_name, r.temperature, r.humidity
FROM sensor_readings AS r
LEFT JOIN device_types AS d ON r.type_id = d.id
