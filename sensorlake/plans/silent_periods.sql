-- Runs of minutes without a valid reading between two minutes that have one, per type name.
WITH minutes AS (
    SELECT DISTINCT coalesce(d.type_name, 'UNKNOWN') AS type_name,
           date_trunc('minute', timezone('UTC', r.event_time)) AS minute
    FROM sensor_readings AS r LEFT JOIN device_types AS d ON r.type_id = d.id
    WHERE r.event_time IS NOT NULL AND isfinite(r.temperature) AND isfinite(r.humidity)
),
following AS (
    SELECT type_name, minute + INTERVAL 1 MINUTE AS silent_from,
           lead(minute) OVER (PARTITION BY type_name ORDER BY minute) AS silent_until
    FROM minutes
)
SELECT type_name, silent_from, silent_until, date_diff('minute', silent_from, silent_until) AS silent_minutes
FROM following WHERE silent_until > silent_from
