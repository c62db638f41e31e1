-- The device-type dimension in ascending id order.
SELECT id, type_name FROM device_types ORDER BY id
