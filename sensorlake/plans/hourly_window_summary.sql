-- Per UTC hour and device-type name over the reading archive: mean temperature
-- (exact decimal sum / count) and exact median humidity, both rounded to 2 decimals
-- on the binary value.  DuckDB dialect, over views sensor_readings and device_types.
WITH valid AS (
    SELECT r.type_id,
           date_trunc('hour', timezone('UTC', r.event_time)) AS window_start,
           r.temperature,
           r.humidity
    FROM sensor_readings AS r
    WHERE r.event_time IS NOT NULL AND isfinite(r.temperature) AND isfinite(r.humidity)
)
SELECT v.window_start AS window_start,
       strftime(v.window_start, '%H:%M') AS window_time,
       coalesce(d.type_name, 'UNKNOWN') AS type_name,
       CAST(printf('%.2f', CAST(sum(CAST(v.temperature AS DECIMAL(28, 10))) AS DOUBLE) / count(*)) AS DOUBLE) AS avg_temperature,
       CAST(printf('%.2f', median(v.humidity)) AS DOUBLE) AS median_humidity
FROM valid AS v
LEFT JOIN device_types AS d ON v.type_id = d.id
GROUP BY v.window_start, coalesce(d.type_name, 'UNKNOWN')
