SELECT user_id, event_type, first_ts, count(*) AS n_readings, avg(value) AS avg_value
FROM (SELECT *, min(ts) OVER (PARTITION BY user_id) AS first_ts FROM events)
WHERE user_id IS NOT NULL AND NOT isnan(value) AND ts <= first_ts + INTERVAL 1 DAY
GROUP BY ALL
