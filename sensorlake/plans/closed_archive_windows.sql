-- Archive windows that a streaming run over the whole archive emits: per-minute
-- summaries whose window end is at or before the largest valid event time minus 5 s.
WITH valid AS (
    SELECT r.type_id,
           date_trunc('minute', timezone('UTC', r.event_time)) AS window_start,
           timezone('UTC', r.event_time) AS event_time,
           r.temperature,
           r.humidity
    FROM sensor_readings AS r
    WHERE r.event_time IS NOT NULL AND isfinite(r.temperature) AND isfinite(r.humidity)
),
summary AS (
    SELECT v.window_start AS window_start,
           strftime(v.window_start, '%H:%M') AS window_time,
           coalesce(d.type_name, 'UNKNOWN') AS type_name,
           CAST(printf('%.2f', CAST(sum(CAST(v.temperature AS DECIMAL(28, 10))) AS DOUBLE) / count(*)) AS DOUBLE) AS avg_temperature,
           CAST(printf('%.2f', median(v.humidity)) AS DOUBLE) AS median_humidity
    FROM valid AS v
    LEFT JOIN device_types AS d ON v.type_id = d.id
    GROUP BY v.window_start, coalesce(d.type_name, 'UNKNOWN')
)
SELECT * FROM summary
WHERE window_start + INTERVAL 60 SECOND <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM valid)
