-- Runs of abnormal moments per type and measure over the reading archive.
WITH judged AS (
    SELECT r.type_id, date_trunc('millisecond', timezone('UTC', r.event_time)) AS moment, m.measure, m.distance, m.allowed
    FROM sensor_readings AS r JOIN device_profiles AS p USING (type_id),
    LATERAL (VALUES ('temperature', abs(r.temperature - p.temp_mean), 3 * p.temp_sd + 0.000001),
                    ('humidity', abs(r.humidity - p.hum_mean), 3 * p.hum_sd + 0.000001)) AS m (measure, distance, allowed)
    WHERE r.event_time IS NOT NULL AND isfinite(r.temperature) AND isfinite(r.humidity)
),
moments AS (
    SELECT type_id, measure, moment, count(*) FILTER (distance > allowed) AS n, max(distance) FILTER (distance > allowed) AS peak
    FROM judged GROUP BY ALL
),
numbered AS (
    SELECT *, lead(moment) OVER (PARTITION BY type_id, measure ORDER BY moment) AS next_moment,
           row_number() OVER (PARTITION BY type_id, measure ORDER BY moment)
           - row_number() OVER (PARTITION BY type_id, measure, n > 0 ORDER BY moment) AS run
    FROM moments
)
SELECT type_id, measure, min(moment) AS abnormal_from,
       CASE WHEN count(next_moment) = count(*) THEN max(next_moment) END AS normal_from,
       sum(n)::BIGINT AS n_readings, max(peak) AS peak_deviation
FROM numbered WHERE n > 0 GROUP BY type_id, measure, run
