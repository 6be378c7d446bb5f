WITH horizons(horizon_hours) AS (VALUES (6), (12), (24), (48))
SELECT owner_id AS icustay_id, horizon_hours,
       avg(valuenum) FILTER (feature_name = 'avg_heart_rate') AS avg_heart_rate,
       avg(valuenum) FILTER (feature_name = 'avg_sbp') AS avg_sbp,
       avg(valuenum) FILTER (feature_name = 'avg_dbp') AS avg_dbp,
       avg(valuenum) FILTER (feature_name = 'avg_temp') AS avg_temp,
       count(*) AS n_readings
FROM $readings JOIN horizons ON micros BETWEEN 0 AND horizon_hours * 3600000000
WHERE source_table = 'chartevents' AND valuenum IS NOT NULL
GROUP BY ALL
