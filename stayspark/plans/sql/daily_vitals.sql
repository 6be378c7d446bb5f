SELECT owner_id AS icustay_id, (1 + micros // 86400000000)::INT AS stay_day,
       avg(valuenum) FILTER (feature_name = 'avg_heart_rate') AS avg_heart_rate,
       avg(valuenum) FILTER (feature_name = 'avg_sbp') AS avg_sbp,
       avg(valuenum) FILTER (feature_name = 'avg_dbp') AS avg_dbp,
       avg(valuenum) FILTER (feature_name = 'avg_temp') AS avg_temp,
       count(*) AS n_readings
FROM $readings
WHERE source_table = 'chartevents' AND valuenum IS NOT NULL AND micros >= 0
GROUP BY ALL
